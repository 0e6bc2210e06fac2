"""Dense surrogate keys and global ranks without a single-partition window.

A global ``row_number()`` or ``rank()`` with no PARTITION BY moves the whole
table into one task.  Instead rows are range-partitioned on the sort order and
sorted inside each partition, and every row records its partition and its
place in that partition.  That layout is checkpointed once (the range bounds
are sampled, so it must not be recomputed differently), per-partition counts
are summed into offsets (one row per partition, a bounded broadcast), and each
row's position is its partition's offset plus its place.  Ids come out dense,
1..N, in the requested total order, however the input was partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_root

_PID, _PLACE, _BEFORE = "__pid", "__place", "__before"


def _ordered_layout(df: DataFrame, order_by: Sequence[Column], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)
    # Without an explicit count AQE may merge adjacent small range partitions,
    # which keeps their order.
    ranged = df.repartitionByRange(partitions, *order_by) if partitions else df.repartitionByRange(*order_by)
    laid_out = (
        ranged
        .sortWithinPartitions(*order_by)
        .withColumn(_PID, F.spark_partition_id())
        # monotonically_increasing_id is (partition << 33) + place in partition
        .withColumn(_PLACE, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33))
    )
    return laid_out.checkpoint(eager=True)


def _offsets(laid_out: DataFrame, weight: Column) -> DataFrame:
    per_partition = laid_out.groupBy(_PID).agg(F.sum(weight).alias("__w"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    return per_partition.select(_PID, F.coalesce(F.sum("__w").over(before), F.lit(0)).alias(_BEFORE))


def with_dense_ids(
    df: DataFrame, id_col: str, order_by: Sequence[Column], partitions: int | None = None
) -> DataFrame:
    """Add ``id_col`` (int) numbering rows 1..N in the total order ``order_by``.

    Rows equal in every ordering column may swap ids; give a total order when
    ids must be repeatable.
    """
    laid_out = _ordered_layout(df, order_by, partitions)
    offsets = _offsets(laid_out, F.lit(1))
    numbered = laid_out.join(F.broadcast(offsets), _PID).withColumn(
        id_col, (F.col(_BEFORE) + F.col(_PLACE) + 1).cast("int")
    )
    return numbered.select(id_col, *df.columns)


def global_rank(df: DataFrame, rank_col: str, value: str, descending: bool = True) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows with a strictly better ``value``.

    Ties share a rank, as SQL ``rank()`` over the whole table, but computed by
    counting rows per distinct value and numbering those values with the
    partitioned layout above; rows get their rank through a join on value.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    order = [F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()]
    laid_out = _ordered_layout(counts, order, None)
    offsets = _offsets(laid_out, F.col("__n"))
    inside = Window.partitionBy(_PID).orderBy(F.col(_PLACE)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = laid_out.join(F.broadcast(offsets), _PID).select(
        value,
        (F.col(_BEFORE) + F.coalesce(F.sum("__n").over(inside), F.lit(0)) + 1).cast("int").alias(rank_col),
    )
    return df.join(ranks, df[value].eqNullSafe(ranks[value])).drop(ranks[value])


def with_running_total(
    df: DataFrame, total_col: str, weight: str, order_by: Sequence[Column], partitions: int | None = None
) -> DataFrame:
    """Add ``total_col`` (long): the sum of ``weight`` over all rows before each row.

    With a weight of one this is a row's place, from 0, in the total order.
    The order is laid out as for dense ids; a running sum inside each range
    partition is added to the total of the partitions before it.
    """
    laid_out = _ordered_layout(df, order_by, partitions)
    offsets = _offsets(laid_out, F.col(weight))
    inside = Window.partitionBy(_PID).orderBy(_PLACE).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col(_BEFORE) + F.coalesce(F.sum(weight).over(inside), F.lit(0))
    return laid_out.join(F.broadcast(offsets), _PID).select(*df.columns, total.cast("long").alias(total_col))


def with_positions(df: DataFrame, position_col: str, order_by: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Add ``position_col`` (long): each row's place, from 0, in the total order ``order_by``."""
    laid_out = _ordered_layout(df, order_by, partitions)
    offsets = _offsets(laid_out, F.lit(1))
    return laid_out.join(F.broadcast(offsets), _PID).select(
        *df.columns, (F.col(_BEFORE) + F.col(_PLACE)).alias(position_col)
    )
