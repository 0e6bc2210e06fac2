"""Access to the landed raw tables of the museum pipeline.

A source folder holds one Parquet dataset per raw table
(``museum_listings``, ``weather_readings`` and ``<set>_docs``).  The listing
and weather tables carry the declared CSV columns plus provenance
(``src_file``, ``loaded_at``); readers select those columns by name and cast
them to the declared types, so extra or reordered columns never shift values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schemas import KEYED_DOC_SCHEMA, LISTING_SCHEMA, PROVENANCE, WEATHER_SCHEMA


def table_path(source_dir: str, name: str) -> str:
    """Location of a raw table's Parquet dataset under a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_listing_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed listing line: the 14 declared columns plus provenance."""
    schema = T.StructType(LISTING_SCHEMA.fields + PROVENANCE.fields)
    return conform(spark.read.parquet(table_path(source_dir, "museum_listings")), schema)


def read_weather_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed temperature line: the 7 declared columns plus provenance."""
    schema = T.StructType(WEATHER_SCHEMA.fields + PROVENANCE.fields)
    return conform(spark.read.parquet(table_path(source_dir, "weather_readings")), schema)


def read_keyed_docs(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    """One row per landed JSON document file of a keyed set, e.g. 'category'."""
    return conform(spark.read.parquet(table_path(source_dir, f"{dataset}_docs")), KEYED_DOC_SCHEMA)
