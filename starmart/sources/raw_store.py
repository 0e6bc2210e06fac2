"""The eight raw tables, loaded from delivered files, each file once.

A delivery is a list of files: which table each belongs to, where it lies, and the
name and landing time it is to be known by.  ``RawStore.load`` reads only the files
that no finished load took in, writes their rows and the list of files to new
folders, and then commits both with one record.  Readers see committed loads only.
A load stopped before its record is simply not there; the next one takes the same
files in again, so none is lost and none counts twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schemas import KEYED_DATASETS, KEYED_DOC_SCHEMA, LISTING_SCHEMA, PROVENANCE, WEATHER_SCHEMA
from starmart.sources.commit_log import CommitLog

RAW_SCHEMAS = {
    "museum_listings": T.StructType(LISTING_SCHEMA.fields + PROVENANCE.fields),
    "weather_readings": T.StructType(WEATHER_SCHEMA.fields + PROVENANCE.fields),
    **{f"{name}_docs": KEYED_DOC_SCHEMA for name in KEYED_DATASETS},
}
FILE_LIST = "table string, path string, src_file string, loaded_at timestamp"

#: Stands for a quoted empty value while a CSV file is read, to tell it from a missing one.
_EMPTY = "\u0001empty\u0001"


def _plain_path(path: Column) -> Column:
    """A local path however its scheme is written; other paths as they are."""
    return F.regexp_replace(path, "^file:/*", "/")


def read_csv_lines(spark: SparkSession, paths: list[str], schema: T.StructType, multiline: bool) -> DataFrame:
    """Lines of CSV files with a header, with the declared columns and ``path``.

    An empty unquoted value is null and a quoted one the empty string.  A value that
    is not of its column's type is null, and its line stays.  Spaces, line breaks and
    quotes inside values are kept.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    lines = (
        spark.read.schema(text)
        .options(header=True, multiLine=multiline, lineSep="\n", escape='"', emptyValue=_EMPTY, mode="PERMISSIVE")
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(paths)
    )
    filled = {f.name: F.when(F.col(f.name) == _EMPTY, "").otherwise(F.col(f.name)) for f in schema.fields}
    typed = [filled[f.name].try_cast(f.dataType).alias(f.name) for f in schema.fields]
    return lines.select(*typed, F.col("_metadata.file_path").alias("path"))


def read_documents(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row per file: its whole text as ``body``, and ``path``."""
    return spark.read.text(paths, wholetext=True).select(F.col("value").alias("body"), F.col("_metadata.file_path").alias("path"))


def read_files(spark: SparkSession, table: str, files: DataFrame) -> DataFrame:
    """Rows of a raw table from its delivered files, known by the names and times in ``files``.

    Only the paths pass through the driver, as they do in any read by Spark.
    """
    paths = [r.path for r in files.select("path").collect()]
    if table == "museum_listings":
        rows = read_csv_lines(spark, paths, LISTING_SCHEMA, multiline=True)
    elif table == "weather_readings":
        rows = read_csv_lines(spark, paths, WEATHER_SCHEMA, multiline=False)
    else:
        rows = read_documents(spark, paths)
    # File paths come back with special characters escaped; a plus sign is not one of them.
    read_path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    named = files.select(_plain_path(F.col("path")).alias("at"), "src_file", "loaded_at")
    joined = rows.withColumn("at", _plain_path(read_path)).join(named, "at")
    return joined.select(*RAW_SCHEMAS[table].fieldNames())


class RawStore:
    """Raw tables under ``root``, made of the rows of every committed load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log = CommitLog(spark, f"{self.root}/loads")

    def _union(self, folders: list[str], schema: T.StructType | str) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def loads(self) -> list[str]:
        """Names of the committed loads, oldest first."""
        return [name for name, _ in self.log.records()]

    def loaded_files(self) -> DataFrame:
        """Every file taken in so far: table, path, src_file, loaded_at."""
        return self._union([f"{self.root}/data/{name}/files" for name in self.loads()], FILE_LIST)

    def table(self, name: str, loads: list[str] | None = None) -> DataFrame:
        """A raw table, over all committed loads or those given."""
        held = [load for load, value in self.log.records() if name in value["tables"] and (loads is None or load in loads)]
        return self._union([f"{self.root}/data/{load}/{name}" for load in held], RAW_SCHEMAS[name])

    def load(self, files: DataFrame, before_commit: Callable[[], None] = lambda: None) -> str | None:
        """Take in the files that no earlier load did; returns the load's name, or None if there were none.

        A file is known by its table, ``src_file`` and ``loaded_at``: delivered again
        under a later time it is a new file.  ``before_commit`` runs when all rows are
        written but not yet visible; if it fails, so does the load.
        """
        known = ["table", "src_file", "loaded_at"]
        new = files.join(self.loaded_files(), known, "left_anti").dropDuplicates(known)
        name = uuid.uuid4().hex
        folder = f"{self.root}/data/{name}"
        new.select("table", "path", "src_file", "loaded_at").write.parquet(f"{folder}/files")
        new = self._union([f"{folder}/files"], FILE_LIST)
        tables = sorted(r[0] for r in new.select("table").distinct().collect())
        if unknown := set(tables) - set(RAW_SCHEMAS):
            raise ValueError(f"files for unknown tables: {sorted(unknown)}")
        if not tables:
            return None

        def write(table: str) -> None:
            read_files(self.spark, table, new.where(F.col("table") == table)).write.parquet(f"{folder}/{table}")

        # Side by side, so that one table's last long file doesn't keep the others waiting.
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            list(pool.map(write, tables))
        before_commit()
        self.log.add(name, {"tables": tables})
        return name

