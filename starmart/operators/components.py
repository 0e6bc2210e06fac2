"""Connected components of a graph held as a table of links.

The labels move by alternating two star contractions: every node points its
larger neighbours at its smallest one, then its smaller ones too.  The number
of passes grows with the logarithm of the longest path, each pass is a
``groupBy`` and a join on slim rows, and every pass is checkpointed, so neither
lineage nor any one task ever holds the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_root


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Point the neighbours of each node at the smallest node near it."""
    if larger:
        near = links.union(links.select("v", "u"))
        hooks = near.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))
        moved = near.where("v > u").join(hooks, "u")
    else:
        near = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        hooks = near.groupBy("u").agg(F.min("v").alias("low"))
        moved = near.join(hooks, "u").union(hooks.select("u", F.col("u").alias("v"), "low"))
    return moved.select(F.col("v").alias("u"), F.col("low").alias("v")).where("u != v").distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of a link; component is its smallest node.

    Links have no direction; repeated links, self-links and links with a null
    end change nothing, and a node with self-links only has no row.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u != v").checkpoint()
    total = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
    before = None
    while (now := links.agg(total).head()[0]) != before:
        before = now
        links = _star(_star(links, larger=True), larger=False).checkpoint()
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
