"""Shard documents over a consistent-hash ring with bounded loads.

Every shard stands at many points of a ring of hashes and takes the keys behind
each point.  A shard has a capacity; keys that find it full go on clockwise to
the next point whose shard has room.  The capacities add up to the number of
rows and differ by one at most, so the balance is exact, while most keys stay
where the plain ring puts them when shards are added or removed.

Rows are laid out once in ring order.  A shard then takes runs of that order,
so a few numbers per ring point, never rows, decide the overflow.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import with_positions


def ring_points(shards: int, points_per_shard: int) -> list[tuple[int, int]]:
    """(ring position, shard) of every virtual node, clockwise."""
    return sorted((crc32(f"shard {s} point {v}".encode()), s) for s in range(shards) for v in range(points_per_shard))


def bounded_runs(counts: list[int], owners: list[int], shards: int) -> list[tuple[int, int, int, int]]:
    """Runs (first row, end, shard, first slot) of the ring order that fill every shard.

    ``counts[i]`` rows lie before ring point i, whose shard is ``owners[i]``.
    Each shard first takes its own rows while it has room; the rest walk clockwise.
    """
    rows = sum(counts)
    room = [rows // shards + (s < rows % shards) for s in range(shards)]
    used = [0] * shards
    runs, over = [], []

    def take(first: int, end: int, shard: int) -> int:
        taken = min(end - first, room[shard] - used[shard])
        if taken:
            runs.append((first, first + taken, shard, used[shard]))
            used[shard] += taken
        return first + taken

    first = 0
    for count, shard in zip(counts, owners, strict=True):
        left = take(first, first + count, shard)
        over.append((left, first + count))
        first += count
    waiting: list[tuple[int, int]] = []
    for lap in range(2):
        for i, shard in enumerate(owners):
            while waiting and used[shard] < room[shard]:
                a, b = waiting.pop()
                if (a := take(a, b, shard)) < b:
                    waiting.append((a, b))
            if not lap and over[i][0] < over[i][1]:
                waiting.append(over[i])
    return sorted(runs)


def _last_at_most(bounds: list[int], value: Column) -> Column:
    """Place of the last of the ascending ``bounds`` that is at most ``value``, by halving."""
    steps = F.lit([1 << k for k in reversed(range(len(bounds).bit_length()))])
    known = F.lit(bounds)
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(known, at + step) <= value, at + step).otherwise(at))


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", points_per_shard: int = 64) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place there, from 0).

    Shard sizes differ by one row at most.  The ring position comes from the id
    alone, so equal ids, null ids too, lie side by side; repeated rows all get a
    slot of their own, and an empty table gives no row.  All columns are laid
    out in ring order once, so pass the ones that are needed.
    """
    points = ring_points(shards, points_per_shard)
    # The arc before the first point starts at 0; what lies past the last point belongs to the first.
    arcs, owners = [0, *(p + 1 for p, _ in points)], [*(s for _, s in points), points[0][1]]
    ring = F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary"))
    rest = F.xxhash64(*[F.col(c).cast("string") for c in docs.columns])
    placed = with_positions(docs.withColumn("__ring", ring), "__row", [F.col("__ring"), F.col(id_col), rest])
    per_arc = dict(placed.groupBy(_last_at_most(arcs, F.col("__ring")).alias("arc")).count().collect())
    runs = bounded_runs([per_arc.get(i, 0) for i in range(len(arcs))], owners, shards) or [(0, 0, 0, 0)]
    firsts, _, owner, slots = (list(x) for x in zip(*runs, strict=True))
    return (
        placed.withColumn("__run", _last_at_most(firsts, F.col("__row")))
        .withColumn("shard", F.get(F.lit(owner), "__run"))
        .withColumn("slot", F.col("__row") - F.get(F.lit(firsts), "__run") + F.get(F.lit(slots), "__run"))
        .select(*docs.columns, "shard", "slot")
    )


def shard_documents(spark: SparkSession, source_dir: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every row of ``documents``, with the size and checksum of its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    return assign_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
