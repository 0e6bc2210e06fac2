"""An upsert target kept as an append-only log of per-key candidates.

Each micro-batch appends, for every key it touches, its greatest row in the
merge order, as a new numbered segment.  The current table is the greatest
row per key over the live segments.  Merging is a max, so it is
order-insensitive and idempotent: a batch replayed after a failure, a late
file with an earlier rank, or any choice of batch boundaries all give the
same current table.  Only committed Parquet files are visible, so a batch
that failed half way adds nothing.

Segments are numbered in write order (one past the highest existing number),
not by the stream's batch id, so a new checkpoint or a second writer never
files rows behind a compaction.  Compaction writes the current table as a new
segment and then a marker; only a compaction whose marker committed counts,
so a compaction that died half way hides nothing.  Readers skip the segments
before the last counted compaction by partition pruning, so reading cost
follows the table's size, not its history.  Older segments are left in place
for a retention job to remove.  One writer at a time per target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.latest import latest_by_key
from starmart.session import path_exists

SEGMENT = "segment"
MARKERS = "_compactions"


def _segment_name(seq: int, compacted: bool = False) -> str:
    # Zero-padded so names sort as numbers.
    return f"{seq:015d}{'c' if compacted else 'b'}"


class LatestLog:
    """Append-only, segmented upsert target keyed by ``keys`` and merged by ``order``."""
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        keys: Sequence[str],
        order: Sequence[str],
        partition_by: str | None = None,
        compact_every: int = 20,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.order = list(order)
        self.values = [f.name for f in schema.fields if f.name not in self.keys]
        self.partition_by = partition_by
        self.compact_every = compact_every

    def _winners(self, rows: DataFrame) -> DataFrame:
        return latest_by_key(rows, self.keys, [F.col(c) for c in self.order], self.values)

    def _write(self, rows: DataFrame, segment: str) -> None:
        data = rows.withColumn(SEGMENT, F.lit(segment))
        parts = [SEGMENT] + ([self.partition_by] if self.partition_by else [])
        if self.partition_by:
            # Gather rows of one partition value, letting AQE split a heavy one.
            data = data.hint("rebalance", self.partition_by)
        data.write.mode("append").partitionBy(*parts).parquet(self.path)

    def _list(self, path: str) -> list[str]:
        if not path_exists(self.spark, path):
            return []
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(path)
        return [s.getPath().getName() for s in root.getFileSystem(conf).listStatus(root) if s.isDirectory()]

    def segments(self) -> list[str]:
        """Segment names present, in order."""
        names = self._list(self.path)
        return sorted(n.split("=", 1)[1] for n in names if n.startswith(f"{SEGMENT}="))

    def _next_seq(self) -> int:
        return 1 + max((int(s[:-1]) for s in self.segments()), default=-1)

    def _live_from(self) -> str | None:
        """The last compaction whose marker committed."""
        done = [
            n.split("=", 1)[1]
            for n in self._list(f"{self.path}/{MARKERS}")
            if n.startswith("seq=") and path_exists(self.spark, f"{self.path}/{MARKERS}/{n}/_SUCCESS")
        ]
        return max(done) if done else None

    def append(self, rows: DataFrame, batch_id: int | None = None) -> int:
        """Append each key's greatest row of ``rows`` as a new segment, and
        compact when enough segments have piled up.  Returns the segment's
        number, which grows with every append.  ``batch_id`` is not needed for
        the merge, which is idempotent."""
        seq = self._next_seq()
        self._write(self._winners(rows.select(*self.schema.fieldNames())), _segment_name(seq))
        live_from = self._live_from()
        live = [s for s in self.segments() if live_from is None or s >= live_from]
        if len(live) > self.compact_every:
            self.compact()
        return seq

    def compact(self) -> None:
        """Write the current table as one segment covering every earlier one,
        then its marker."""
        name = _segment_name(self._next_seq(), compacted=True)
        self._write(self.current(), name)
        marker = self.spark.createDataFrame([(name,)], "segment string")
        marker.coalesce(1).write.mode("errorifexists").json(f"{self.path}/{MARKERS}/seq={name}")

    def log(self, where: Column | None = None) -> DataFrame:
        """Rows of the live segments (those from the last compaction on)."""
        if not self.segments():
            return self.spark.createDataFrame([], self.schema)
        full = T.StructType(self.schema.fields + [T.StructField(SEGMENT, T.StringType())])
        rows = self.spark.read.schema(full).parquet(self.path)
        live_from = self._live_from()
        if live_from is not None:
            rows = rows.where(F.col(SEGMENT) >= F.lit(live_from))
        if where is not None:
            rows = rows.where(where)
        return rows.select(*self.schema.fieldNames())

    def current(self, where: Column | None = None) -> DataFrame:
        """The greatest row per key over the live segments.

        ``where`` filters the log before the merge; on the partition column
        it prunes the files read.  Keys must not straddle the filter."""
        return self._winners(self.log(where)).select(*self.schema.fieldNames())


def run_available(stream: DataFrame, checkpoint: str, handle_batch) -> None:
    """Process every file landed so far, then stop; progress is checkpointed."""
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handle_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
