"""Declared-schema CSV readers round-trip listing and weather lines."""

from pyspark.sql import functions as F

from starmart.plans import staging
from starmart.schemas import LISTING_SCHEMA, WEATHER_SCHEMA
from starmart.sources.csv import read_museums_csv, read_weather_csv
from starmart.sources.raw import read_listing_lines, read_weather_lines
from tests.conftest import source_dirs
from tests.frames import assert_same, spark_rows


def test_listing_csv_round_trip(spark, tmp_path):
    source_dir = source_dirs()[0]
    lines = read_listing_lines(spark, source_dir).select(*LISTING_SCHEMA.fieldNames())
    path = str(tmp_path / "listings")
    (
        lines.write.option("header", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    )
    back = read_museums_csv(spark, path)
    assert_same(
        spark_rows(staging.clean_museums(back)), spark_rows(staging.clean_museums(lines)), "staged from csv"
    )
    assert back.count() == lines.count()


def test_weather_csv_round_trip(spark, tmp_path):
    source_dir = source_dirs()[0]
    lines = read_weather_lines(spark, source_dir).select(*WEATHER_SCHEMA.fieldNames())
    path = str(tmp_path / "weather")
    lines.write.option("header", True).option("ignoreTrailingWhiteSpace", False).csv(path)
    back = read_weather_csv(spark, path)
    assert dict(back.dtypes)["dt"] == "date"
    same = staging.clean_weather(back, "United States", "2012-10-01")
    assert_same(spark_rows(same), spark_rows(staging.clean_weather(lines, "United States", "2012-10-01")), "weather csv")
