"""Latest row per key and top rows per group, keeping ties.

``latest_by_key`` is the merge rule of every upsert in the package: among the
rows of one key, keep the one that is greatest in a given order.  It is a
``groupBy`` with ``max_by``, which Spark aggregates partially before the
shuffle, so a key holding a large share of the rows costs one buffer per map
task, not one task holding all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], values: Sequence[str]
) -> DataFrame:
    """One row per key: the values of its greatest row in ``order``.

    Struct comparison gives lexicographic order with nulls lowest and NaN
    highest among doubles.
    """
    winner = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*order))
    return df.groupBy(*keys).agg(winner.alias("__w")).select(*keys, *[F.col(f"__w.{v}").alias(v) for v in values])


def top_with_ties(df: DataFrame, group: Sequence[str], value: str, k: int, rank_col: str) -> DataFrame:
    """Rows whose ``value`` rank in their group is at most ``k``; ties kept.

    rank = 1 + rows of the group with a strictly higher value.  Rows are first
    counted per (group, value), the ranking runs over those counts (a few rows
    per group even when one group holds a third of the table), and qualifying
    (group, value) pairs are joined back to the rows.
    """
    from pyspark.sql import Window

    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("__n"))
    higher = (
        Window.partitionBy(*group).orderBy(F.col(value).desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = counts.withColumn(rank_col, (F.coalesce(F.sum("__n").over(higher), F.lit(0)) + 1).cast("int"))
    kept = ranked.where(F.col(rank_col) <= k).drop("__n").select(
        *[F.col(c).alias(f"__k_{c}") for c in [*group, value]], rank_col
    )
    # Null-safe on every column, so a null group or value keeps its rows as
    # SQL rank() does (null values rank after all others).
    cond = [df[c].eqNullSafe(kept[f"__k_{c}"]) for c in [*group, value]]
    return df.join(kept, cond).drop(*[f"__k_{c}" for c in [*group, value]])
