"""Cleaning and staging: raw listings, temperatures and keyed documents to rows.

These jobs produce the four staging tables of the star schema (museums,
weather, categories, travelers) and the staged forms of the other keyed
document sets (rating histograms, tags, quotes, reviews).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import city_from_address, first_element, unpivot_positions, widen_positions
from starmart.functions.text import is_valid_number
from starmart.schemas import RATING_LEVELS, TRAVELER_TYPES
from starmart.sources import keyed_docs
from starmart.session import checkpoint_root, scratch_dir
from starmart.sources.raw import read_keyed_docs, read_listing_lines, read_weather_lines

DEFAULT_COUNTRY = "United States"
DEFAULT_DATE = dt.date(2012, 10, 1)


def as_date(value: dt.date | str) -> dt.date:
    """A date given as a date or an ISO string."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


# ---------------------------------------------------------------- museums


def clean_museums(lines: DataFrame) -> DataFrame:
    """Derive the city, keep (name, rating, city, address), drop incomplete
    rows and duplicates.  Nothing is trimmed or case-folded."""
    projected = lines.select(
        F.col("MuseumName").alias("museumname"),
        F.col("Rating").alias("rating"),
        city_from_address("Address").alias("city"),
        F.col("Address").alias("address"),
    )
    complete = projected.where(
        F.col("museumname").isNotNull()
        & is_valid_number("rating")
        & F.col("city").isNotNull()
        & F.col("address").isNotNull()
    )
    return complete.distinct()


def staged_museums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged museums over every scrape: one row per distinct complete
    (museumname, rating, city, address)."""
    return clean_museums(read_listing_lines(spark, source_dir))


# ---------------------------------------------------------------- weather


def clean_weather(lines: DataFrame, country: str, since: dt.date | str) -> DataFrame:
    """Keep one country from ``since`` on, four columns, distinct rows.

    Null and NaN temperatures stay; both filters reach the Parquet scan."""
    kept = lines.where((F.col("Country") == F.lit(country)) & (F.col("dt") >= F.lit(as_date(since))))
    return kept.select(
        "dt",
        F.col("AverageTemperature").alias("averagetemperature"),
        F.col("City").alias("city"),
        F.col("Country").alias("country"),
    ).distinct()


def staged_weather(
    spark: SparkSession, source_dir: str, country: str = DEFAULT_COUNTRY, since: dt.date | str = DEFAULT_DATE
) -> DataFrame:
    """Staged weather: distinct (dt, temperature, city, country) of one country."""
    return clean_weather(read_weather_lines(spark, source_dir), country, since)


# ---------------------------------------------------------------- keyed documents


def latest_doc_entries(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    """Surviving (name, items) entries of a keyed set under the entry rules."""
    return keyed_docs.latest_entries(read_keyed_docs(spark, source_dir, dataset))


def clean_categories(latest: DataFrame) -> DataFrame:
    """One (museum, first category) row per name; null for an empty list."""
    return latest.select(F.col("name").alias("museum"), first_element("items").alias("category"))


def clean_travelers(latest: DataFrame) -> DataFrame:
    """Five (museum, type, number) rows per name, in traveler-type order."""
    return latest.select(
        F.col("name").alias("museum"), unpivot_positions("items", TRAVELER_TYPES, "type", "number")
    )


def explode_items(latest: DataFrame, value_col: str) -> DataFrame:
    """One row per name and list item, with the item's 1-based position."""
    return latest.select(
        F.col("name").alias("museum"), F.posexplode("items").alias("position", value_col)
    ).select("museum", (F.col("position") + 1).cast("int").alias("position"), value_col)


def staged_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged categories: one (museum, first listed category) row per document name."""
    return clean_categories(latest_doc_entries(spark, source_dir, "category"))


def staged_travelers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged travelers: five (museum, type, number) rows per document name."""
    return clean_travelers(latest_doc_entries(spark, source_dir, "traveler"))


def staged_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per name with its five rating-histogram counts."""
    latest = latest_doc_entries(spark, source_dir, "rating")
    return latest.select(F.col("name").alias("museum"), *widen_positions("items", RATING_LEVELS))


def staged_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged tags: one row per name and tag position, tags as written."""
    return explode_items(latest_doc_entries(spark, source_dir, "tag"), "tag")


def staged_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged quotes: one row per name and quote position, text as decoded."""
    return explode_items(latest_doc_entries(spark, source_dir, "quote"), "quote")


def staged_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged reviews: one row per name and review position, whole texts."""
    return explode_items(latest_doc_entries(spark, source_dir, "review"), "review")


def museum_all_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bridge table: every listed category of each name, by position."""
    return explode_items(latest_doc_entries(spark, source_dir, "category"), "category")


def traveler_counts_wide(latest: DataFrame) -> DataFrame:
    """One row per name with its five parsed traveler counts as columns."""
    return latest.select(F.col("name").alias("museum"), *widen_positions("items", TRAVELER_TYPES))


def traveler_mix_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per name with its five traveler-type counts as columns."""
    return traveler_counts_wide(latest_doc_entries(spark, source_dir, "traveler"))


def museum_max_traveler_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest traveler count per name; names with no valid count are absent.

    Computed on the one-row-per-name form, so it needs no shuffle beyond the
    entry merge."""
    wide = traveler_mix_wide(spark, source_dir)
    largest = F.greatest(*[F.col(t) for t in TRAVELER_TYPES])
    return wide.select("museum", largest.alias("max_number")).where(F.col("max_number").isNotNull())


# ---------------------------------------------------------------- reconciliation


def staging_reconciliation(
    spark: SparkSession, source_dir: str, country: str = DEFAULT_COUNTRY, since: dt.date | str = DEFAULT_DATE
) -> DataFrame:
    """Raw versus staged row counts per source, with the number of bad files.

    Each count is one small aggregate tagged with its source and measure; a
    final aggregation lines them up as columns."""

    def measure(source: str, name: str, value: DataFrame) -> DataFrame:
        return value.select(F.lit(source).alias("source"), F.lit(name).alias("measure"), F.col("v").cast("bigint").alias("v"))

    def rows(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("v"))

    parts = [
        measure("museum", "raw_rows", rows(read_listing_lines(spark, source_dir))),
        measure("museum", "staged_rows", rows(staged_museums(spark, source_dir))),
        measure("weather", "raw_rows", rows(read_weather_lines(spark, source_dir))),
        measure("weather", "staged_rows", rows(staged_weather(spark, source_dir, country, since))),
    ]
    for source, rows_per_name in (("category", 1), ("traveler", len(TRAVELER_TYPES))):
        # One parse per document set serves all three of its measures.
        checkpoint_root(spark)
        parsed = keyed_docs.parse_docs(read_keyed_docs(spark, source_dir, source)).checkpoint(eager=True)
        summary = keyed_docs.summarize_parsed(parsed)
        names = keyed_docs.entries_of_parsed(parsed).select("name").distinct()
        parts.append(measure(source, "raw_rows", summary.agg(F.coalesce(F.sum("key_count"), F.lit(0)).alias("v"))))
        parts.append(measure(source, "bad_files", summary.agg(F.count(F.when(~F.col("valid"), 1)).alias("v"))))
        parts.append(measure(source, "staged_rows", names.agg((F.count(F.lit(1)) * rows_per_name).alias("v"))))
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)

    def pick(name: str):
        return F.coalesce(F.sum(F.when(F.col("measure") == name, F.col("v"))), F.lit(0)).cast("bigint").alias(name)

    return tagged.groupBy("source").agg(pick("raw_rows"), pick("bad_files"), pick("staged_rows"))


# ---------------------------------------------------------------- results stated in SQL
# Plain SQL (DuckDB dialect) stating what the keyed-document jobs return, over
# the raw tables registered as views under their names; tests compare the two.

STAGED_MUSEUMS_SQL = """
SELECT DISTINCT museumname, rating, city, address FROM (
  SELECT MuseumName AS museumname, Rating AS rating, Address AS address,
         CASE WHEN len(string_split(Address, ', ')) >= 2 THEN string_split(Address, ', ')[-2] END AS city
  FROM museum_listings)
WHERE museumname IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) AND city IS NOT NULL AND address IS NOT NULL
"""

STAGED_WEATHER_SQL = """
SELECT DISTINCT dt, AverageTemperature AS averagetemperature, City AS city, Country AS country
FROM weather_readings WHERE Country = 'United States' AND dt >= DATE '2012-10-01'
"""

# Surviving (name, list) entries of one document set: valid bodies only, the
# last occurrence of a name by (src_file, position in body).
LATEST_ENTRIES_SQL_TEMPLATE = """
WITH docs AS (
  SELECT src_file, body FROM {table} WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
members AS (
  SELECT d.src_file, e.id AS pos, e.key AS name, e.value AS list, e.type AS kind
  FROM docs d, json_each(d.body) e),
bad AS (
  SELECT src_file FROM members WHERE kind NOT IN ('ARRAY', 'NULL')
  UNION
  SELECT m.src_file FROM members m, json_each(m.list) i WHERE m.kind = 'ARRAY' AND i.type NOT IN ('VARCHAR', 'NULL')),
latest AS (
  SELECT name, list FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY src_file DESC, pos DESC) AS rn
    FROM members WHERE src_file NOT IN (SELECT src_file FROM bad))
  WHERE rn = 1),
items AS (
  SELECT l.name, CAST(i.key AS INTEGER) + 1 AS position, i.value ->> '$' AS item
  FROM latest l, json_each(l.list) i WHERE json_type(l.list) = 'ARRAY')
"""


def _count_sql(item: str) -> str:
    cleaned = f"replace(regexp_replace({item}, '^\\s+|\\s+$', '', 'g'), ',', '')"
    return f"CASE WHEN regexp_full_match({cleaned}, '[+-]?[0-9]+') THEN TRY_CAST({cleaned} AS INTEGER) END"


STAGED_CATEGORIES_SQL = LATEST_ENTRIES_SQL_TEMPLATE.format(table="category_docs") + """
SELECT name AS museum, list ->> 0 AS category FROM latest
"""

ALL_CATEGORIES_SQL = LATEST_ENTRIES_SQL_TEMPLATE.format(table="category_docs") + """
SELECT name AS museum, position, item AS category FROM items
"""

STAGED_TAGS_SQL = LATEST_ENTRIES_SQL_TEMPLATE.format(table="tag_docs") + """
SELECT name AS museum, position, item AS tag FROM items
"""

STAGED_QUOTES_SQL = LATEST_ENTRIES_SQL_TEMPLATE.format(table="quote_docs") + """
SELECT name AS museum, position, item AS quote FROM items
"""

STAGED_REVIEWS_SQL = LATEST_ENTRIES_SQL_TEMPLATE.format(table="review_docs") + """
SELECT name AS museum, position, item AS review FROM items
"""

STAGED_TRAVELERS_SQL = LATEST_ENTRIES_SQL_TEMPLATE.format(table="traveler_docs") + f"""
, types(i, type) AS (VALUES (0, 'families'), (1, 'couples'), (2, 'solo'), (3, 'business'), (4, 'friends'))
SELECT l.name AS museum, t.type, {_count_sql("l.list ->> t.i")} AS number FROM latest l, types t
"""

TRAVELER_MIX_WIDE_SQL = LATEST_ENTRIES_SQL_TEMPLATE.format(table="traveler_docs") + f"""
SELECT name AS museum, {_count_sql("list ->> 0")} AS families, {_count_sql("list ->> 1")} AS couples,
       {_count_sql("list ->> 2")} AS solo, {_count_sql("list ->> 3")} AS business, {_count_sql("list ->> 4")} AS friends
FROM latest
"""

MAX_TRAVELER_COUNT_SQL = f"""
SELECT museum, max(number) AS max_number FROM ({STAGED_TRAVELERS_SQL}) WHERE number IS NOT NULL GROUP BY museum
"""

OBSERVED_TRAVELER_TYPES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY type) AS INTEGER) AS type_id, type
FROM (SELECT DISTINCT type FROM ({STAGED_TRAVELERS_SQL}))
"""

STAGED_RATINGS_SQL = LATEST_ENTRIES_SQL_TEMPLATE.format(table="rating_docs") + f"""
SELECT name AS museum, {_count_sql("list ->> 0")} AS excellent, {_count_sql("list ->> 1")} AS very_good,
       {_count_sql("list ->> 2")} AS average, {_count_sql("list ->> 3")} AS poor, {_count_sql("list ->> 4")} AS terrible
FROM latest
"""


# Per document of one set: validity, name entries (repeats counted) and
# repeated names, null when invalid.
DOC_CHECKS_SQL_TEMPLATE = """
WITH docs AS (
  SELECT src_file, body, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok
  FROM {table}),
members AS (
  SELECT d.src_file, e.key AS name, e.value AS list, e.type AS kind FROM docs d, json_each(d.body) e WHERE d.ok),
bad AS (
  SELECT src_file FROM members WHERE kind NOT IN ('ARRAY', 'NULL')
  UNION
  SELECT m.src_file FROM members m, json_each(m.list) i WHERE m.kind = 'ARRAY' AND i.type NOT IN ('VARCHAR', 'NULL')),
judged AS (SELECT src_file, ok AND src_file NOT IN (SELECT src_file FROM bad) AS valid FROM docs)
SELECT j.src_file, j.valid,
       CASE WHEN j.valid THEN CAST(coalesce(k.key_count, 0) AS INTEGER) END AS key_count,
       CASE WHEN j.valid THEN CAST(coalesce(r.repeated, 0) AS INTEGER) END AS repeated_keys
FROM judged j
LEFT JOIN (SELECT src_file, count(*) AS key_count FROM members GROUP BY src_file) k USING (src_file)
LEFT JOIN (SELECT src_file, count(*) AS repeated FROM (
             SELECT src_file, name FROM members GROUP BY src_file, name HAVING count(*) > 1) GROUP BY src_file) r
  USING (src_file)
"""


def _reconciliation_sql() -> str:
    def docs(source: str, staged: str) -> str:
        checks = DOC_CHECKS_SQL_TEMPLATE.format(table=f"{source}_docs")
        return f"""
    SELECT '{source}' AS source, (SELECT coalesce(sum(key_count), 0) FROM ({checks})) AS raw_rows,
           (SELECT count(*) FROM ({checks}) WHERE NOT valid) AS bad_files, (SELECT count(*) FROM ({staged})) AS staged_rows"""

    return f"""
    SELECT 'museum' AS source, (SELECT count(*) FROM museum_listings) AS raw_rows, CAST(0 AS BIGINT) AS bad_files,
           (SELECT count(*) FROM ({STAGED_MUSEUMS_SQL})) AS staged_rows
    UNION ALL
    SELECT 'weather', (SELECT count(*) FROM weather_readings), 0, (SELECT count(*) FROM ({STAGED_WEATHER_SQL}))
    UNION ALL {docs("category", STAGED_CATEGORIES_SQL)}
    UNION ALL {docs("traveler", STAGED_TRAVELERS_SQL)}
    """


STAGING_RECONCILIATION_SQL = _reconciliation_sql()

# ---------------------------------------------------------------- staging jobs
# The jobs below run the builders above and store what they produce: each
# staged table is written as Parquet (to ``output_dir``, or a new folder under
# the checkpoint root) and returned as read back, and the category and
# traveler jobs first set aside the document bodies that do not parse, with
# their src_file and loaded_at, in ``quarantine_dir``.


def store_table(df: DataFrame, output_dir: str | None, purpose: str) -> DataFrame:
    spark = df.sparkSession
    target = output_dir or scratch_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def set_aside_invalid(docs: DataFrame, quarantine_dir: str) -> DataFrame:
    """Parse documents once: write invalid bodies to the new folder
    ``quarantine_dir`` and return the surviving entries of the valid ones."""
    checkpoint_root(docs.sparkSession)
    parsed = keyed_docs.parse_docs(docs).checkpoint(eager=True)
    parsed.where(~F.col("valid")).select("src_file", "loaded_at", "body").write.mode("errorifexists").parquet(quarantine_dir)
    return keyed_docs.latest_of(keyed_docs.entries_of_parsed(parsed))


def _quarantined_latest(spark: SparkSession, source_dir: str, dataset: str, quarantine_dir: str | None) -> DataFrame:
    target = quarantine_dir or scratch_dir(spark, f"quarantine-{dataset}")
    return set_aside_invalid(read_keyed_docs(spark, source_dir, dataset), target)


def stage_museums(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build and store staging_museum (see ``staged_museums``)."""
    return store_table(staged_museums(spark, source_dir), output_dir, "staging_museum")


def stage_weather(
    spark: SparkSession,
    source_dir: str,
    country: str = DEFAULT_COUNTRY,
    since: dt.date | str = DEFAULT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and store staging_weather (see ``staged_weather``)."""
    return store_table(staged_weather(spark, source_dir, country, since), output_dir, "staging_weather")


def stage_categories(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, quarantine_dir: str | None = None
) -> DataFrame:
    """Set aside unparseable category bodies, then build and store
    staging_category (see ``staged_categories``)."""
    latest = _quarantined_latest(spark, source_dir, "category", quarantine_dir)
    return store_table(clean_categories(latest), output_dir, "staging_category")


def stage_travelers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, quarantine_dir: str | None = None
) -> DataFrame:
    """Set aside unparseable traveler bodies, then build and store
    staging_traveler (see ``staged_travelers``)."""
    latest = _quarantined_latest(spark, source_dir, "traveler", quarantine_dir)
    return store_table(clean_travelers(latest), output_dir, "staging_traveler")


def stage_ratings(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build and store the staged rating histograms (see ``staged_ratings``)."""
    return store_table(staged_ratings(spark, source_dir), output_dir, "staging_rating")


def stage_tags(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build and store the staged tags (see ``staged_tags``)."""
    return store_table(staged_tags(spark, source_dir), output_dir, "staging_tag")


def stage_quotes(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build and store the staged quotes (see ``staged_quotes``)."""
    return store_table(staged_quotes(spark, source_dir), output_dir, "staging_quote")


def stage_reviews(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build and store the staged reviews (see ``staged_reviews``)."""
    return store_table(staged_reviews(spark, source_dir), output_dir, "staging_review")
