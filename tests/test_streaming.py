"""Streaming ingestion equals the batch upserts, across restarts."""

import pytest
from pyspark.sql import functions as F

from starmart.plans import listings, staging, weather
from starmart.sources.raw import read_keyed_docs, read_listing_lines, read_weather_lines
from starmart.streaming import ingest
from starmart.streaming.latest_log import LatestLog
from tests.conftest import source_dirs
from tests.frames import assert_same, spark_rows


def land(table, landing, parts):
    """Write the table as files in two waves split on loaded_at."""
    cutoff = table.select(F.percentile_approx(F.unix_micros("loaded_at"), 0.5, 1000)).first()[0]
    early = table.where(F.unix_micros("loaded_at") <= cutoff).repartition(parts, "src_file")
    late = table.where(F.unix_micros("loaded_at") > cutoff).repartition(parts, "src_file")
    return [early, late]


def two_waves(spark, table, tmp_path, run):
    landing, target, ckpt = str(tmp_path / "landing"), str(tmp_path / "target"), str(tmp_path / "ckpt")
    out = None
    for wave in land(table, landing, 4):
        wave.write.mode("append").parquet(landing)
        out = run(landing, target, ckpt)
    return out


@pytest.mark.parametrize("source_dir", source_dirs())
def test_weather_stream_equals_batch(spark, source_dir, tmp_path):
    got = two_waves(
        spark, read_weather_lines(spark, source_dir), tmp_path,
        lambda l, t, c: ingest.ingest_weather(spark, l, t, c, max_files=3),
    )
    assert_same(spark_rows(got), spark_rows(weather.weather_latest_upsert(spark, source_dir)), "weather stream")


@pytest.mark.parametrize("source_dir", source_dirs())
def test_listing_stream_equals_batch(spark, source_dir, tmp_path):
    got = two_waves(
        spark, read_listing_lines(spark, source_dir), tmp_path,
        lambda l, t, c: ingest.ingest_listings(spark, l, t, c, max_files=3),
    )
    assert_same(spark_rows(got), spark_rows(listings.latest_listing_upsert(spark, source_dir)), "listing stream")


@pytest.mark.parametrize("source_dir", source_dirs())
def test_traveler_doc_stream_equals_batch(spark, source_dir, tmp_path):
    quarantine = str(tmp_path / "quarantine")
    got = two_waves(
        spark, read_keyed_docs(spark, source_dir, "traveler"), tmp_path,
        lambda l, t, c: ingest.merge_traveler_docs(spark, l, t, c, quarantine, max_files=2),
    )
    assert_same(spark_rows(got), spark_rows(staging.stage_travelers(spark, source_dir)), "traveler stream")


@pytest.mark.parametrize("source_dir", source_dirs())
def test_country_mean_stream_equals_batch(spark, source_dir, tmp_path):
    got = two_waves(
        spark, read_weather_lines(spark, source_dir), tmp_path,
        lambda l, t, c: ingest.country_monthly_mean_stream(spark, l, t, c, max_files=3),
    )
    current = weather.weather_latest_upsert(spark, source_dir).where(
        F.col("temperature").isNotNull() & ~F.isnan("temperature")
    )
    batch = current.groupBy("country", "dt").agg(
        F.count(F.lit(1)).alias("station_count"), F.avg("temperature").alias("mean_temperature")
    )
    assert_same(spark_rows(got), spark_rows(batch, got.columns), "country mean stream")


def test_restart_without_new_files_changes_nothing(spark, tmp_path):
    source_dir = source_dirs()[0]
    lines = read_weather_lines(spark, source_dir)
    landing, target, ckpt = str(tmp_path / "l"), str(tmp_path / "t"), str(tmp_path / "c")
    lines.repartition(3).write.parquet(landing)
    first = spark_rows(ingest.ingest_weather(spark, landing, target, ckpt))
    again = spark_rows(ingest.ingest_weather(spark, landing, target, ckpt))
    assert first == again


def test_compaction_keeps_the_current_table(spark, tmp_path):
    source_dir = source_dirs()[0]
    rows = ingest._reading_rows(read_weather_lines(spark, source_dir))
    log = LatestLog(
        spark, str(tmp_path / "log"), ingest.READING_SCHEMA, ingest.STATION_MONTH,
        ["loaded_at", "src_file", "temperature", "uncertainty"], partition_by="dt_decade", compact_every=2,
    )
    slices = rows.randomSplit([1.0] * 5, seed=3)
    for i, part in enumerate(slices):
        log.append(part, i)
    assert any(s.endswith("c") for s in log.segments())
    # batch ids that start again (a new checkpoint) still land after the compaction
    log.append(slices[0], 0)
    assert log.segments()[-1].endswith("b")
    batch = weather.weather_latest_upsert(spark, source_dir)
    got = log.current().select(*batch.columns)
    assert_same(spark_rows(got), spark_rows(batch), "compacted log")


def test_half_written_compaction_is_ignored(spark, tmp_path):
    path = str(tmp_path / "log")
    schema = "k string, t int, v string"
    log = LatestLog(spark, path, spark.createDataFrame([], schema).schema, ["k"], ["t"], compact_every=100)
    log.append(spark.createDataFrame([("a", 1, "x"), ("b", 1, "y")], schema))
    # a compaction segment without its marker, as a job stopped before the marker leaves it
    spark.createDataFrame([("a", 0, "stale")], schema).withColumn("segment", F.lit("000000000000001c")).write.partitionBy(
        "segment"
    ).mode("append").parquet(path)
    assert {r.k: r.v for r in log.current().collect()} == {"a": "x", "b": "y"}
    log.compact()
    log.append(spark.createDataFrame([("a", 2, "z")], schema))
    assert {r.k: r.v for r in log.current().collect()} == {"a": "z", "b": "y"}


def test_empty_landing_gives_empty_results(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    got = ingest.country_monthly_mean_stream(spark, str(landing), str(tmp_path / "t"), str(tmp_path / "c"))
    assert got.count() == 0
