"""Incremental merges: folding the deliveries one at a time into the
current and history tables gives the batch tables."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.plans import listings, weather
from starmart.sources.raw import read_listing_lines, read_weather_lines
from tests.conftest import source_dirs
from tests.frames import assert_same, spark_rows

HISTORY = T.StructType(
    [
        T.StructField("museum_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)


def scrapes(lines):
    return [r[0] for r in lines.select("loaded_at").distinct().orderBy("loaded_at").collect()]


def test_folding_scrapes_into_history_equals_batch(spark):
    source_dir = source_dirs()[0]
    lines = read_listing_lines(spark, source_dir)
    history = spark.createDataFrame([], HISTORY)
    for at in scrapes(lines):
        history = listings.merge_rating_history(history, lines.where(F.col("loaded_at") == at)).checkpoint()
    assert_same(spark_rows(history), spark_rows(listings.listing_rating_history(spark, source_dir), history.columns), "history")


def test_folding_scrapes_into_current_listings_equals_batch(spark):
    source_dir = source_dirs()[0]
    lines = read_listing_lines(spark, source_dir)
    current = listings.keyed_lines(lines).limit(0).select(
        *listings.LISTING_KEY, "rating", "review_count", "fee", "loaded_at", "src_file", "mid_order"
    )
    for at in reversed(scrapes(lines)):
        current = listings.merge_current_listings(current, lines.where(F.col("loaded_at") == at)).checkpoint()
    batch = listings.latest_listing_upsert(spark, source_dir)
    assert_same(spark_rows(current, batch.columns), spark_rows(batch), "current listings")


def test_folding_deliveries_into_current_readings_equals_batch(spark):
    source_dir = source_dirs()[0]
    lines = read_weather_lines(spark, source_dir)
    files = [r[0] for r in lines.select(F.substring_index("src_file", "/", 3)).distinct().collect()]
    current = spark.createDataFrame(
        [], "city string, country string, latitude string, longitude string, dt date, temperature double, "
        "uncertainty double, loaded_at timestamp, src_file string"
    )
    for prefix in files:
        part = lines.where(F.substring_index("src_file", "/", 3) == prefix)
        current = weather.merge_current_readings(current, part).checkpoint()
    batch = weather.weather_latest_upsert(spark, source_dir)
    assert_same(spark_rows(current, batch.columns), spark_rows(batch), "current readings")
