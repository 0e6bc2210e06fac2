"""Declared-schema readers for the original CSV files of listings and weather.

No schema is inferred: every file under the path is read with the declared
columns, in order, and a header line, with ``'"'`` as the escape for doubled
quotes.  The listing ``Description`` is free text holding line breaks, so
listings are read with ``multiline=True`` by default: quoted values are parsed
across lines, which makes each file one split, so large scrapes should land as
many files.  Weather files have no such text and stay splittable.  Surrounding spaces are kept: names that
differ only by them are different museums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import LISTING_SCHEMA, WEATHER_SCHEMA


def _read(spark: SparkSession, path: str, schema, multiline: bool) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_museums_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Listing lines with the 14 declared columns."""
    return _read(spark, path, LISTING_SCHEMA, multiline)


def read_weather_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Temperature lines with the 7 declared columns; ``dt`` parsed as a date."""
    return _read(spark, path, WEATHER_SCHEMA, multiline)
