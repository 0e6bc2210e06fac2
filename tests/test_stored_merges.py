"""Stored tables: what the upsert jobs write, and a second delivery merged into it."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions.text import parse_review_count
from starmart.plans import listings, star, weather
from starmart.sources.keyed_docs import parse_docs
from tests.conftest import source_dirs
from tests.frames import assert_same, spark_rows


@pytest.mark.parametrize("job, table", [(listings.latest_listing_upsert, "museum_listings"), (weather.weather_latest_upsert, "weather_readings")])
def test_second_delivery_merges_into_stored_table(spark, tmp_path, job, table):
    source = source_dirs()[0]
    rows = spark.read.parquet(f"{source}/{table}.parquet")
    late = F.pmod(F.xxhash64("src_file"), F.lit(2)) == 0  # old and new files in both deliveries
    rows.where(late).write.parquet(str(tmp_path / "first" / f"{table}.parquet"))
    rows.where(~late).write.parquet(str(tmp_path / "second" / f"{table}.parquet"))
    job(spark, str(tmp_path / "first"), output_dir=str(tmp_path / "v1"))
    merged = job(spark, str(tmp_path / "second"), table_dir=str(tmp_path / "v1"), output_dir=str(tmp_path / "v2"))
    assert_same(spark_rows(merged), spark_rows(job(spark, source)), table)


def test_star_table_is_stored(spark, tmp_path):
    shown = star.dim_city(spark, source_dirs()[0], output_dir=str(tmp_path / "city"))
    assert_same(spark_rows(spark.read.parquet(str(tmp_path / "city"))), spark_rows(shown), "city")


def test_bodies_that_are_not_one_object_are_invalid(spark):
    # Deliberately broken bodies, made up for this test.
    bodies = {'{"A":["x"]}': True, ' {"A":["x"],"A":[null]} ': True, "{}": True, '{"A":["x"]},"B":["y"]': False,
              '{"A":["x"]},"k":1': False, "{'A':['x']}": False, '{"A":["x"]} {"B":[]}': False, '{"A":[1]}': False,
              '{"A":["x"]},"B":{"c":["y"]}': False, '["x"]': False, '{"A":["x"': False}
    docs = spark.createDataFrame([("f", dt.datetime(2013, 1, 1), b) for b in bodies], "src_file string, loaded_at timestamp, body string")
    assert {r.body: r.valid for r in parse_docs(docs).collect()} == bodies


def test_count_with_line_break_is_no_number(spark):
    rows = spark.createDataFrame([("1,234",), ("123\n",), ("x",)], "c string").select(parse_review_count("c").alias("n")).collect()
    assert [r.n for r in rows] == [1234, None, None]
