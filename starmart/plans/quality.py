"""Data-quality checks on the raw inputs: flagged listing lines, keyed
document validity, and document names that match no listed museum."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import city_from_address, strip_ws
from starmart.functions.text import is_valid_number
from starmart.schemas import KEYED_DATASETS
from starmart.session import checkpoint_root, scratch_dir
from starmart.sources import keyed_docs
from starmart.sources.raw import read_keyed_docs, read_listing_lines

# ReviewCount as digits in groups of three separated by commas, or plain digits.
REVIEW_COUNT_PATTERN = r"^([0-9]{1,3}(,[0-9]{3})*|[0-9]+)\z"


def flag_listing_lines(lines: DataFrame) -> DataFrame:
    """Every listing line with one row per failed check, in column ``reason``."""
    city = city_from_address("Address")
    name = F.col("MuseumName")
    rating = F.col("Rating")
    checks = {
        "no_name": name.isNull(),
        "name_space": name != strip_ws(name),
        "no_rating": ~is_valid_number(rating),
        "rating_range": is_valid_number(rating) & ((rating < 1) | (rating > 5)),
        "no_city": city.isNull(),
        "bad_city": (city == "") | (city != strip_ws(city)),
        "review_count": F.col("ReviewCount").isNotNull() & ~F.col("ReviewCount").rlike(REVIEW_COUNT_PATTERN),
    }
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(r)) for r, cond in checks.items()]),
        lambda r: r.isNotNull(),
    )
    return lines.select(*lines.columns, F.explode(reasons).alias("reason"))


def validate_listings(spark: SparkSession, source_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Distinct (src_file, mid, reason) of listing lines failing a check.

    The flagged lines, with all source columns and their reason, are first
    written to ``quarantine_dir`` (a new folder under the checkpoint root by
    default); the report is read from there."""
    target = quarantine_dir or scratch_dir(spark, "quarantine-listings")
    flag_listing_lines(read_listing_lines(spark, source_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select("src_file", "mid", "reason").distinct()


def validate_keyed_docs(spark: SparkSession, source_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Validity and name counts of every keyed document of the six sets.

    Each body is parsed once.  Invalid bodies are copied with their src_file
    and loaded_at to ``quarantine_dir`` (a new folder under the checkpoint
    root by default), in one folder per set; the report is computed from the
    same parsed rows."""
    checkpoint_root(spark)
    quarantine_dir = quarantine_dir or scratch_dir(spark, "quarantine-docs")
    parsed = None
    for dataset in KEYED_DATASETS:
        part = keyed_docs.parse_docs(read_keyed_docs(spark, source_dir, dataset)).withColumn("dataset", F.lit(dataset))
        parsed = part if parsed is None else parsed.unionByName(part)
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = parsed.where(~F.col("valid")).select("dataset", "src_file", "loaded_at", "body")
        bad.write.mode("errorifexists").partitionBy("dataset").parquet(quarantine_dir)
        summary = keyed_docs.summarize_parsed(parsed.select("dataset", "src_file", "loaded_at", "body", "doc", "valid"))
        rows = summary.select("dataset", "src_file", "valid", "key_count", "repeated_keys").checkpoint(eager=True)
    finally:
        parsed.unpersist()
    return rows


@F.pandas_udf(T.StringType())
def name_match_form(names: pd.Series) -> pd.Series:
    """Stripped, NFC-normalised, lower-cased name used for near matches.

    Spark SQL has no Unicode normalisation function; this runs on distinct
    names only, in Arrow batches."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s.strip()).lower())


def unmatched_keyed_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed-document names that equal no listed museum name exactly, with
    the smallest listed name that matches after normalisation, if any."""
    listed = read_listing_lines(spark, source_dir).where(F.col("MuseumName").isNotNull())
    listed_names = listed.select(F.col("MuseumName").alias("listed")).distinct()
    near = listed_names.withColumn("__form", name_match_form("listed")).groupBy("__form").agg(
        F.min("listed").alias("near_match")
    )
    parts = []
    for dataset in KEYED_DATASETS:
        names = keyed_docs.latest_entries(read_keyed_docs(spark, source_dir, dataset)).select(
            F.lit(dataset).alias("dataset"), "name"
        )
        parts.append(names)
    names = parts[0]
    for p in parts[1:]:
        names = names.unionByName(p)
    unmatched = names.join(listed_names, names["name"] == listed_names["listed"], "left_anti")
    with_form = unmatched.withColumn("__form", name_match_form("name"))
    return with_form.join(near, "__form", "left").select("dataset", "name", "near_match")


# Plain SQL (DuckDB dialect) stating what validate_listings returns, over the
# raw table registered as view ``museum_listings``.
LISTING_CHECKS_SQL = r"""
WITH lines AS (
  SELECT *, CASE WHEN len(string_split(Address, ', ')) >= 2 THEN string_split(Address, ', ')[-2] END AS city
  FROM museum_listings),
flags AS (
  SELECT src_file, mid, 'no_name' AS reason FROM lines WHERE MuseumName IS NULL
  UNION ALL SELECT src_file, mid, 'name_space' FROM lines WHERE regexp_matches(MuseumName, '^\s|\s$')
  UNION ALL SELECT src_file, mid, 'no_rating' FROM lines WHERE Rating IS NULL OR isnan(Rating)
  UNION ALL SELECT src_file, mid, 'rating_range' FROM lines WHERE NOT isnan(Rating) AND (Rating < 1 OR Rating > 5)
  UNION ALL SELECT src_file, mid, 'no_city' FROM lines WHERE city IS NULL
  UNION ALL SELECT src_file, mid, 'bad_city' FROM lines WHERE city = '' OR regexp_matches(city, '^\s|\s$')
  UNION ALL SELECT src_file, mid, 'review_count' FROM lines
     WHERE ReviewCount IS NOT NULL AND NOT regexp_full_match(ReviewCount, '[0-9]{1,3}(,[0-9]{3})*|[0-9]+'))
SELECT DISTINCT src_file, mid, reason FROM flags
"""


def _keyed_sql():
    from starmart.plans.staging import DOC_CHECKS_SQL_TEMPLATE, LATEST_ENTRIES_SQL_TEMPLATE

    validity = "\nUNION ALL\n".join(
        f"SELECT '{d}' AS dataset, * FROM ({DOC_CHECKS_SQL_TEMPLATE.format(table=f'{d}_docs')})" for d in KEYED_DATASETS
    )
    names = " UNION ALL ".join(
        f"SELECT '{d}' AS dataset, name FROM ({LATEST_ENTRIES_SQL_TEMPLATE.format(table=f'{d}_docs')} SELECT name FROM latest)"
        for d in KEYED_DATASETS
    )
    unmatched = rf"""
    WITH listed AS (SELECT DISTINCT MuseumName AS n FROM museum_listings WHERE MuseumName IS NOT NULL),
    forms AS (SELECT lower(nfc_normalize(regexp_replace(n, '^\s+|\s+$', '', 'g'))) AS f, min(n) AS near_match
              FROM listed GROUP BY 1),
    names AS ({names})
    SELECT dataset, name, near_match FROM names
    LEFT JOIN forms ON lower(nfc_normalize(regexp_replace(name, '^\s+|\s+$', '', 'g'))) = forms.f
    WHERE name NOT IN (SELECT n FROM listed)
    """
    return validity, unmatched


KEYED_DOC_CHECKS_SQL, UNMATCHED_KEYED_NAMES_SQL = _keyed_sql()
