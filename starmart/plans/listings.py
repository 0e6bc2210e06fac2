"""Listing scrapes over time: current rows, rating history, review growth and
the per-city and per-category reports built on the current rows.

A museum listing is identified by (MuseumName, Address) exactly as written.
Lines are ordered by (loaded_at, src_file, mid as an integer); the greatest
line is the current one.  Exact repeats are identical, so ties never decide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import city_from_address, parse_review_count, strip_ws
from starmart.functions.text import is_valid_number
from starmart.operators.keys import global_rank
from starmart.operators.latest import latest_by_key, top_with_ties
from starmart.plans import staging
from starmart.plans.staging import STAGED_MUSEUMS_SQL
from starmart.sources.raw import read_listing_lines

LISTING_KEY = ["museum_name", "address"]


def line_order():
    """Merge order of listing lines: loaded_at, then src_file, then mid."""
    return [F.col("loaded_at"), F.col("src_file"), F.col("mid_order")]


def keyed_lines(lines: DataFrame) -> DataFrame:
    """Lines with both key parts present, renamed, with their sort columns."""
    return lines.where(F.col("MuseumName").isNotNull() & F.col("Address").isNotNull()).select(
        F.col("MuseumName").alias("museum_name"),
        F.col("Address").alias("address"),
        F.col("Rating").alias("rating"),
        parse_review_count("ReviewCount").alias("review_count"),
        strip_ws("Fee").alias("fee"),
        F.col("Description").alias("description"),
        "loaded_at",
        "src_file",
        F.col("mid").try_cast("bigint").alias("mid_order"),
    )


def current_listings(lines: DataFrame, with_description: bool = False) -> DataFrame:
    """One row per (museum_name, address): the newest line's values."""
    values = ["rating", "review_count", "fee", "loaded_at"] + (["description"] if with_description else [])
    return latest_by_key(keyed_lines(lines), LISTING_KEY, line_order(), values)


def latest_listing_upsert(
    spark: SparkSession, source_dir: str, table_dir: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Merge the source's lines into the current-listing table: newest scrape wins per name and address.

    ``table_dir`` is the table as an earlier call stored it (none at first);
    the merged table is stored in the new folder ``output_dir`` and returned.
    """
    lines = read_listing_lines(spark, source_dir)
    if table_dir is None:
        values = ["rating", "review_count", "fee", "loaded_at", "src_file", "mid_order"]
        merged = latest_by_key(keyed_lines(lines), LISTING_KEY, line_order(), values)
    else:
        merged = merge_current_listings(spark.read.parquet(table_dir), lines)
    return staging.store_table(merged, output_dir, "current-listings").drop("src_file", "mid_order")


def listing_rating_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of each listing's rating with validity intervals.

    A version starts at a listing's first valid rating and whenever the rating
    differs from the previous line's; of versions starting at the same
    loaded_at only the last counts.  Windows run per listing, whose size is
    bounded by its number of scrape lines.
    """
    # Lines equal in (src_file, mid) are copies: collapse them before the
    # per-listing window, so a listing repeated many times stays a few rows.
    lines = (
        keyed_lines(read_listing_lines(spark, source_dir))
        .where(is_valid_number("rating"))
        .select(*LISTING_KEY, "rating", "loaded_at", "src_file", "mid_order")
        .distinct()
    )
    by_key = Window.partitionBy(*LISTING_KEY).orderBy(*line_order())
    starts = lines.withColumn("__prev", F.lag("rating").over(by_key)).where(
        F.col("__prev").isNull() | (F.col("__prev") != F.col("rating"))
    )
    last_per_instant = latest_by_key(
        starts.withColumnRenamed("loaded_at", "valid_from"),
        [*LISTING_KEY, "valid_from"],
        [F.col("src_file"), F.col("mid_order")],
        ["rating"],
    )
    nxt = Window.partitionBy(*LISTING_KEY).orderBy("valid_from")
    return last_per_instant.select(
        *LISTING_KEY,
        "rating",
        "valid_from",
        F.lead("valid_from").over(nxt).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def merge_current_listings(current: DataFrame, lines: DataFrame) -> DataFrame:
    """Insert-or-replace new listing lines into a current-listing table.

    ``current`` has the columns of ``latest_listing_upsert`` plus the merge
    order (src_file, mid_order); a line replaces the stored row only if it
    ranks higher.  Folding the scrapes in any order gives the batch table."""
    values = ["rating", "review_count", "fee", "loaded_at", "src_file", "mid_order"]
    incoming = keyed_lines(lines).select(*LISTING_KEY, *values)
    return latest_by_key(current.select(*LISTING_KEY, *values).unionByName(incoming), LISTING_KEY, line_order(), values)


def merge_rating_history(history: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge a later scrape's lines into a rating history, closing superseded
    versions.

    The stored current version's rating is the predecessor of the first new
    line, so new versions start exactly where a full rebuild would start
    them; versions are then re-linked (valid_to, is_current) per listing."""
    new = (
        keyed_lines(lines)
        .where(is_valid_number("rating"))
        .select(*LISTING_KEY, "rating", "loaded_at", "src_file", "mid_order")
        .distinct()
    )
    current = history.where("is_current").select(*LISTING_KEY, F.col("rating").alias("__current"))
    by_key = Window.partitionBy(*LISTING_KEY).orderBy(*line_order())
    seeded = new.join(current, LISTING_KEY, "left").withColumn(
        "__prev", F.coalesce(F.lag("rating").over(by_key), F.col("__current"))
    )
    starts = seeded.where(F.col("__prev").isNull() | (F.col("__prev") != F.col("rating")))
    added = latest_by_key(
        starts.withColumnRenamed("loaded_at", "valid_from"), [*LISTING_KEY, "valid_from"], [F.col("src_file"), F.col("mid_order")], ["rating"]
    ).withColumn("__rank", F.lit(1))
    kept = history.select(*LISTING_KEY, "rating", "valid_from").withColumn("__rank", F.lit(0))
    versions = latest_by_key(
        kept.unionByName(added), [*LISTING_KEY, "valid_from"], [F.col("__rank")], ["rating"]
    )
    nxt = Window.partitionBy(*LISTING_KEY).orderBy("valid_from")
    return versions.select(
        *LISTING_KEY, "rating", "valid_from", F.lead("valid_from").over(nxt).alias("valid_to")
    ).withColumn("is_current", F.col("valid_to").isNull())


def review_growth_between_scrapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review-count growth from a listing's first to its latest counted line."""
    lines = keyed_lines(read_listing_lines(spark, source_dir)).where(F.col("review_count").isNotNull())
    order = F.struct(*line_order())
    per_key = lines.groupBy(*LISTING_KEY).agg(
        F.min_by(F.struct("loaded_at", "review_count"), order).alias("first"),
        F.max_by(F.struct("loaded_at", "review_count"), order).alias("last"),
        F.countDistinct("loaded_at").alias("__instants"),
    )
    seconds = F.unix_micros(F.col("last.loaded_at")) - F.unix_micros(F.col("first.loaded_at"))
    growth = F.col("last.review_count") - F.col("first.review_count")
    return per_key.where(F.col("__instants") >= 2).select(
        *LISTING_KEY,
        F.col("first.loaded_at").alias("first_at"),
        F.col("first.review_count").alias("first_count"),
        F.col("last.loaded_at").alias("last_at"),
        F.col("last.review_count").alias("last_count"),
        growth.alias("growth"),
        (growth / (seconds / F.lit(86_400_000_000.0))).alias("growth_per_day"),
    )


def current_with_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current listings with the city derived from the address."""
    return current_listings(read_listing_lines(spark, source_dir)).withColumn("city", city_from_address("address"))


def city_museum_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city: current museums, rated ones, rating stats, reviews, fees."""
    rows = current_with_city(spark, source_dir).where(F.col("city").isNotNull())
    valid = F.when(is_valid_number("rating"), F.col("rating"))
    return rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("museums"),
        F.count(valid).alias("rated"),
        F.avg(valid).alias("mean_rating"),
        F.max(valid).alias("max_rating"),
        F.sum("review_count").alias("total_reviews"),
        F.count(F.when(F.col("fee") == "Yes", 1)).alias("fee_yes"),
        F.count(F.when(F.col("fee") == "No", 1)).alias("fee_no"),
    )


def review_count_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cities ranked by the total review count of their current listings."""
    rows = current_with_city(spark, source_dir).where(F.col("review_count").isNotNull() & F.col("city").isNotNull())
    per_city = rows.groupBy("city").agg(
        F.sum("review_count").alias("total_reviews"),
        F.count(F.lit(1)).alias("museums"),
        F.max("review_count").alias("most_reviewed"),
    )
    return global_rank(per_city, "city_rank", "total_reviews").select(
        "city", "total_reviews", "museums", "most_reviewed", "city_rank"
    )


def duplicate_museum_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names listed at more than one address, with their distinct cities."""
    rows = current_with_city(spark, source_dir)
    per_name = rows.groupBy("museum_name").agg(
        F.count(F.lit(1)).alias("address_count"), F.countDistinct("city").alias("city_count")
    )
    return per_name.where(F.col("address_count") > 1)


def rated_current_with_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current listings joined to their main category by exact name."""
    current = current_listings(read_listing_lines(spark, source_dir))
    cats = staging.staged_categories(spark, source_dir).where(F.col("category").isNotNull())
    return current.join(cats, current["museum_name"] == cats["museum"]).drop("museum")


def category_rating_leaders(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The top-k rated current museums of each main category, ties kept."""
    rows = rated_current_with_category(spark, source_dir).where(is_valid_number("rating"))
    leaders = top_with_ties(rows.select("category", "museum_name", "address", "rating"), ["category"], "rating", k, "rank")
    return leaders.select("category", "museum_name", "address", "rating", "rank")


def category_city_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Museum counts and mean rating per (category, city), with subtotals per
    category, per city and overall, told apart by ``level``."""
    rows = rated_current_with_category(spark, source_dir).withColumn("city", city_from_address("address"))
    rows = rows.where(F.col("city").isNotNull())
    valid = F.when(is_valid_number("rating"), F.col("rating"))
    cube = rows.cube("category", "city").agg(
        F.grouping_id().alias("__g"), F.count(F.lit(1)).alias("museums"), F.avg(valid).alias("mean_rating")
    )
    level = (
        F.when(F.col("__g") == 0, "both")
        .when(F.col("__g") == 1, "category")
        .when(F.col("__g") == 2, "city")
        .otherwise("total")
    )
    return cube.select(level.alias("level"), "category", "city", "museums", "mean_rating")


def listed_rating_per_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean valid current rating per exact museum name."""
    current = current_listings(read_listing_lines(spark, source_dir)).where(is_valid_number("rating"))
    return current.groupBy("museum_name").agg(F.avg("rating").alias("listed_rating"))


def rating_histogram_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean stars from each rating histogram against the listed rating."""
    from starmart.schemas import RATING_LEVELS, RATING_STARS

    ratings = staging.staged_ratings(spark, source_dir)
    complete = F.lit(True)
    for level in RATING_LEVELS:
        complete = complete & F.col(level).isNotNull()
    total = sum((F.col(level).cast("bigint") for level in RATING_LEVELS), F.lit(0).cast("bigint"))
    stars = sum((F.col(level).cast("bigint") * s for level, s in zip(RATING_LEVELS, RATING_STARS)), F.lit(0).cast("bigint"))
    hist = ratings.where(complete).select("museum", total.alias("total_ratings"), stars.alias("__stars"))
    hist = hist.where(F.col("total_ratings") > 0).withColumn("mean_stars", F.col("__stars") / F.col("total_ratings"))
    listed = listed_rating_per_name(spark, source_dir)
    joined = hist.join(listed, hist["museum"] == listed["museum_name"], "left")
    return joined.select(
        "museum",
        "total_ratings",
        "mean_stars",
        "listed_rating",
        (F.col("mean_stars") - F.col("listed_rating")).alias("difference"),
    )


def traveler_type_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traveler counts per category and type, with each type's share."""
    travelers = staging.staged_travelers(spark, source_dir)
    cats = staging.staged_categories(spark, source_dir).where(F.col("category").isNotNull())
    joined = travelers.join(cats, "museum")
    totals = joined.groupBy("category", "type").agg(F.coalesce(F.sum("number"), F.lit(0)).cast("bigint").alias("total"))
    cat_total = F.sum("total").over(Window.partitionBy("category"))
    return totals.withColumn("share", F.when(cat_total != 0, F.col("total") / cat_total))


def approx_distinct_names_per_city(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct names per city of the staged listings
    (HyperLogLog++ with relative standard deviation ``rsd``)."""
    staged = staging.staged_museums(spark, source_dir)
    return staged.groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("museumname", rsd).alias("distinct_names")
    )


def sample_museums_by_category(
    spark: SparkSession, source_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Repeatable stratified sample: every staged museum with a main category
    is kept independently with probability ``fraction``.

    The draw is a hash of the seed and the row's values, not a per-partition
    random stream, so the sample does not depend on input order or layout.
    """
    staged = staging.staged_museums(spark, source_dir)
    cats = staging.staged_categories(spark, source_dir).where(F.col("category").isNotNull())
    rows = staged.join(cats, staged["museumname"] == cats["museum"]).select(
        "category", "museumname", "rating", "city", "address"
    )
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in rows.columns]), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return rows.where(draw < F.lit(fraction))



def scrape_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listing scrape (the folder after ``museums/`` in src_file): its
    lines, the distinct listings (name and address) it holds, how many of
    them no earlier scrape had, and its lines beyond one per listing."""
    lines = read_listing_lines(spark, source_dir).withColumn(
        "scrape", F.regexp_extract("src_file", r"^museums/([^/]+)/", 1)
    )
    per_scrape = lines.groupBy("scrape").agg(
        F.count(F.lit(1)).alias("lines"), F.min("loaded_at").alias("first_loaded_at")
    )
    keyed = lines.where(F.col("MuseumName").isNotNull() & F.col("Address").isNotNull())
    per_listing = keyed.groupBy("MuseumName", "Address", "scrape").agg(
        F.count(F.lit(1)).alias("__n"), F.min("loaded_at").alias("__at")
    )
    first = per_listing.groupBy("MuseumName", "Address").agg(
        F.min(F.struct("__at", "scrape")).alias("__first")
    )
    flagged = per_listing.join(first, ["MuseumName", "Address"]).withColumn(
        "__new", F.col("__first.scrape") == F.col("scrape")
    )
    listed = flagged.groupBy("scrape").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(F.when(F.col("__new"), 1)).alias("new_listings"),
        F.sum(F.col("__n") - 1).alias("repeated_lines"),
    )
    return per_scrape.join(listed, "scrape", "left").select(
        "scrape",
        "first_loaded_at",
        "lines",
        F.coalesce("listings", F.lit(0)).alias("listings"),
        F.coalesce("new_listings", F.lit(0)).alias("new_listings"),
        F.coalesce("repeated_lines", F.lit(0)).cast("bigint").alias("repeated_lines"),
    )

# ---------------------------------------------------------------- results stated in SQL
# Plain SQL (DuckDB dialect) stating what the jobs above return, over the raw
# table registered as view ``museum_listings``; tests compare the two.

CURRENT_LISTINGS_SQL = r"""
SELECT museum_name, address, rating, review_count, fee, loaded_at FROM (
  SELECT MuseumName AS museum_name, Address AS address, Rating AS rating,
         CASE WHEN regexp_full_match(replace(ReviewCount, ',', ''), '[0-9]+')
              THEN TRY_CAST(replace(ReviewCount, ',', '') AS BIGINT) END AS review_count,
         regexp_replace(Fee, '^\s+|\s+$', '', 'g') AS fee, loaded_at,
         row_number() OVER (PARTITION BY MuseumName, Address
                            ORDER BY loaded_at DESC, src_file DESC, TRY_CAST(mid AS BIGINT) DESC) AS rn
  FROM museum_listings WHERE MuseumName IS NOT NULL AND Address IS NOT NULL)
WHERE rn = 1
"""

_CURRENT_WITH_CITY = f"""
WITH cur AS (
  SELECT *, CASE WHEN len(string_split(address, ', ')) >= 2 THEN string_split(address, ', ')[-2] END AS city
  FROM ({CURRENT_LISTINGS_SQL}))
"""

CITY_MUSEUM_SUMMARY_SQL = _CURRENT_WITH_CITY + """
SELECT city, count(*) AS museums,
       count(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN 1 END) AS rated,
       avg(CASE WHEN NOT isnan(rating) THEN rating END) AS mean_rating,
       max(CASE WHEN NOT isnan(rating) THEN rating END) AS max_rating,
       CAST(sum(review_count) AS BIGINT) AS total_reviews,
       count(CASE WHEN fee = 'Yes' THEN 1 END) AS fee_yes, count(CASE WHEN fee = 'No' THEN 1 END) AS fee_no
FROM cur WHERE city IS NOT NULL GROUP BY city
"""

REVIEW_COUNT_BY_CITY_SQL = _CURRENT_WITH_CITY + """
SELECT city, total_reviews, museums, most_reviewed,
       CAST(rank() OVER (ORDER BY total_reviews DESC) AS INTEGER) AS city_rank
FROM (SELECT city, CAST(sum(review_count) AS BIGINT) AS total_reviews, count(*) AS museums, max(review_count) AS most_reviewed
      FROM cur WHERE review_count IS NOT NULL AND city IS NOT NULL GROUP BY city)
"""

DUPLICATE_MUSEUM_NAMES_SQL = _CURRENT_WITH_CITY + """
SELECT museum_name, count(DISTINCT address) AS address_count, count(DISTINCT city) AS city_count
FROM cur GROUP BY museum_name HAVING count(DISTINCT address) > 1
"""

_KEYED_LINES = r"""
WITH lines AS (
  SELECT MuseumName AS museum_name, Address AS address, Rating AS rating, loaded_at, src_file,
         TRY_CAST(mid AS BIGINT) AS mid_order,
         CASE WHEN regexp_full_match(replace(ReviewCount, ',', ''), '[0-9]+')
              THEN TRY_CAST(replace(ReviewCount, ',', '') AS BIGINT) END AS review_count
  FROM museum_listings WHERE MuseumName IS NOT NULL AND Address IS NOT NULL)
"""

REVIEW_GROWTH_SQL = _KEYED_LINES + """
, ordered AS (
  SELECT *, row_number() OVER (PARTITION BY museum_name, address ORDER BY loaded_at, src_file, mid_order) AS up,
            row_number() OVER (PARTITION BY museum_name, address ORDER BY loaded_at DESC, src_file DESC, mid_order DESC) AS down,
            count(DISTINCT loaded_at) OVER (PARTITION BY museum_name, address) AS instants
  FROM lines WHERE review_count IS NOT NULL)
SELECT f.museum_name, f.address, f.loaded_at AS first_at, f.review_count AS first_count,
       l.loaded_at AS last_at, l.review_count AS last_count, l.review_count - f.review_count AS growth,
       (l.review_count - f.review_count) / ((epoch_us(l.loaded_at) - epoch_us(f.loaded_at)) / 86400000000.0) AS growth_per_day
FROM ordered f JOIN ordered l ON f.museum_name = l.museum_name AND f.address = l.address AND f.up = 1 AND l.down = 1
WHERE f.instants >= 2
"""

RATING_HISTORY_SQL = _KEYED_LINES + """
, valid AS (SELECT * FROM lines WHERE rating IS NOT NULL AND NOT isnan(rating)),
starts AS (
  SELECT *, lag(rating) OVER (PARTITION BY museum_name, address ORDER BY loaded_at, src_file, mid_order) AS prev FROM valid),
versions AS (
  SELECT museum_name, address, rating, loaded_at AS valid_from,
         row_number() OVER (PARTITION BY museum_name, address, loaded_at ORDER BY src_file DESC, mid_order DESC) AS rn
  FROM starts WHERE prev IS NULL OR prev <> rating)
SELECT museum_name, address, rating, valid_from,
       lead(valid_from) OVER (PARTITION BY museum_name, address ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY museum_name, address ORDER BY valid_from) IS NULL AS is_current
FROM versions WHERE rn = 1
"""


CITY_DIMENSION_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY city) AS INTEGER) AS city_id, city AS city_name, 'United States' AS country
FROM (SELECT DISTINCT city FROM ({STAGED_MUSEUMS_SQL}))
"""

APPROX_DISTINCT_NAMES_EXACT_SQL = f"""
SELECT city, count(*) AS rows, count(DISTINCT museumname) AS distinct_names FROM ({STAGED_MUSEUMS_SQL}) GROUP BY city
"""


def _category_sql():
    from starmart.plans.staging import STAGED_CATEGORIES_SQL, STAGED_RATINGS_SQL, STAGED_TRAVELERS_SQL

    cats = f"cats AS (SELECT * FROM ({STAGED_CATEGORIES_SQL}) WHERE category IS NOT NULL)"
    leaders = _CURRENT_WITH_CITY + f"""
    , {cats},
    j AS (SELECT c.category, l.museum_name, l.address, l.rating FROM cur l JOIN cats c ON l.museum_name = c.museum
          WHERE l.rating IS NOT NULL AND NOT isnan(l.rating))
    SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY rating DESC) AS INTEGER) AS rank FROM j)
    WHERE rank <= 3
    """
    rollup = _CURRENT_WITH_CITY + f"""
    , {cats},
    j AS (SELECT c.category, l.city, l.rating FROM cur l JOIN cats c ON l.museum_name = c.museum WHERE l.city IS NOT NULL)
    SELECT CASE grouping(category, city) WHEN 0 THEN 'both' WHEN 1 THEN 'category' WHEN 2 THEN 'city' ELSE 'total' END AS level,
           category, city, count(*) AS museums, avg(CASE WHEN NOT isnan(rating) THEN rating END) AS mean_rating
    FROM j GROUP BY CUBE (category, city)
    """
    mix = f"""
    WITH t AS ({STAGED_TRAVELERS_SQL}), {cats},
    g AS (SELECT c.category, t.type, CAST(coalesce(sum(t.number), 0) AS BIGINT) AS total
          FROM t JOIN cats c ON t.museum = c.museum GROUP BY c.category, t.type)
    SELECT category, type, total,
           CASE WHEN sum(total) OVER (PARTITION BY category) <> 0 THEN total / sum(total) OVER (PARTITION BY category) END AS share
    FROM g
    """
    histogram = f"""
    WITH r AS ({STAGED_RATINGS_SQL}), cur AS ({CURRENT_LISTINGS_SQL}),
    listed AS (SELECT museum_name, avg(rating) AS listed_rating FROM cur
               WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY museum_name),
    h AS (SELECT museum,
                 CAST(excellent AS BIGINT) + very_good + average + poor + terrible AS total_ratings,
                 5 * CAST(excellent AS BIGINT) + 4 * CAST(very_good AS BIGINT) + 3 * CAST(average AS BIGINT)
                   + 2 * CAST(poor AS BIGINT) + terrible AS stars
          FROM r WHERE excellent IS NOT NULL AND very_good IS NOT NULL AND average IS NOT NULL
                   AND poor IS NOT NULL AND terrible IS NOT NULL)
    SELECT h.museum, h.total_ratings, h.stars / h.total_ratings AS mean_stars, l.listed_rating,
           h.stars / h.total_ratings - l.listed_rating AS difference
    FROM h LEFT JOIN listed l ON h.museum = l.museum_name WHERE h.total_ratings > 0
    """
    return leaders, rollup, mix, histogram


CATEGORY_RATING_LEADERS_SQL, CATEGORY_CITY_ROLLUP_SQL, TRAVELER_TYPE_BY_CATEGORY_SQL, RATING_HISTOGRAM_MEAN_SQL = _category_sql()

SCRAPE_COVERAGE_SQL = r"""
WITH l AS (SELECT *, regexp_extract(src_file, '^museums/([^/]+)/', 1) AS scrape FROM museum_listings),
per_scrape AS (SELECT scrape, min(loaded_at) AS first_loaded_at, count(*) AS lines FROM l GROUP BY scrape),
per_listing AS (
  SELECT MuseumName, Address, scrape, count(*) AS n, min(loaded_at) AS seen_at FROM l
  WHERE MuseumName IS NOT NULL AND Address IS NOT NULL GROUP BY MuseumName, Address, scrape),
ranked AS (SELECT *, row_number() OVER (PARTITION BY MuseumName, Address ORDER BY seen_at, scrape) AS rn FROM per_listing),
listed AS (SELECT scrape, count(*) AS listings, count(CASE WHEN rn = 1 THEN 1 END) AS new_listings,
                  CAST(sum(n - 1) AS BIGINT) AS repeated_lines FROM ranked GROUP BY scrape)
SELECT p.scrape, p.first_loaded_at, p.lines, coalesce(listings, 0) AS listings,
       coalesce(new_listings, 0) AS new_listings, coalesce(repeated_lines, 0) AS repeated_lines
FROM per_scrape p LEFT JOIN listed USING (scrape)
"""
