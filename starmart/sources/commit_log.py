"""A durable list of finished steps, the one thing readers have to trust.

Data is first written to folders that nobody reads.  One small record then names
those folders.  The record is a single file that appears in one step, so a run
stopped at any point leaves either the whole step or nothing of it.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from starmart.session import path_exists

_SCHEMA = "place long, key string, value string"


class CommitLog:
    """Records under ``path``, in the order they were added; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def records(self) -> list[tuple[str, dict]]:
        """(key, value) of every record, oldest first: one small row per finished step."""
        if not path_exists(self.spark, self.path):
            return []
        rows = self.spark.read.schema(_SCHEMA).json(self.path).orderBy("place").collect()
        return [(r.key, json.loads(r.value)) for r in rows]

    def add(self, key: str, value: dict) -> None:
        """Add a record that becomes visible whole or not at all."""
        record: DataFrame = self.spark.createDataFrame([(len(self.records()), key, json.dumps(value))], _SCHEMA)
        record.coalesce(1).write.mode("append").json(self.path)
