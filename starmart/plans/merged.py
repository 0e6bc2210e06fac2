"""One flat data set for analysis: each current listing with all that documents say of its name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import parse_review_count, widen_positions
from starmart.operators.latest import latest_by_key
from starmart.plans import staging
from starmart.plans.listings import LISTING_KEY, line_order
from starmart.schemas import RATING_LEVELS, TRAVELER_TYPES
from starmart.session import scratch_dir
from starmart.sources.raw import read_listing_lines
from starmart.sources.raw_store import read_csv_lines

#: List columns and the documents they come from.
LISTS = {"categories": "category", "tags": "tag", "quotes": "quote", "reviews": "review"}
COUNTS = (*TRAVELER_TYPES, *RATING_LEVELS)


def merged_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current listings joined to their name's documents, which same-named museums share.

    A name that a document set lacks has nulls there; empty lists stay empty.
    """
    lines = read_listing_lines(spark, source_dir).where("MuseumName IS NOT NULL AND Address IS NOT NULL")
    values = {
        "description": F.col("Description"), "rating": F.col("Rating"),
        "review_count": parse_review_count("ReviewCount"), "feature_count": F.col("FeatureCount"),
    }
    rows = latest_by_key(
        lines.select(
            F.col("MuseumName").alias("museum_name"), F.col("Address").alias("address"),
            *[c.alias(f"_{n}") for n, c in values.items()],
            "loaded_at", "src_file", F.col("mid").try_cast("bigint").alias("mid_order"),
        ),
        LISTING_KEY, line_order(), [f"_{n}" for n in values],
    ).withColumnsRenamed({f"_{n}": n for n in values})

    def documents(dataset: str, *columns) -> DataFrame:
        return staging.latest_doc_entries(spark, source_dir, dataset).select(F.col("name").alias("museum_name"), *columns)

    rows = rows.join(documents("traveler", *widen_positions("items", TRAVELER_TYPES)), "museum_name", "left")
    rows = rows.join(documents("rating", *widen_positions("items", RATING_LEVELS)), "museum_name", "left")
    for column, dataset in LISTS.items():
        rows = rows.join(documents(dataset, F.col("items").alias(column)), "museum_name", "left")
    return rows.select(*LISTING_KEY, *values, *COUNTS, *LISTS)


def write_nested_csv(rows: DataFrame, path: str) -> None:
    """CSV files with a header, lists as JSON arrays; empty texts are quoted and nulls are not."""
    flat = [F.to_json(f.name).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name) for f in rows.schema]
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    rows.select(*flat).write.options(**options).csv(path)


def read_nested_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows that ``write_nested_csv`` wrote, line breaks and quotes included."""
    lists = {f.name for f in schema if isinstance(f.dataType, T.ArrayType)}
    flat = T.StructType([T.StructField(f.name, T.StringType() if f.name in lists else f.dataType) for f in schema])
    lines = read_csv_lines(spark, [path], flat, multiline=True)
    return lines.select(*[F.from_json(f.name, f.dataType).alias(f.name) if f.name in lists else f.name for f in schema])


def merged_museum_dataset(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the merged data set as CSV files and return it as they hold it."""
    rows = merged_rows(spark, source_dir)
    path = output_dir or scratch_dir(spark, "merged-museums")
    write_nested_csv(rows, path)
    return read_nested_csv(spark, path, rows.schema)
