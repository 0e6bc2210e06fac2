"""Streaming ingestion jobs for weather lines, listing lines and traveler
documents, plus the streaming country-month mean temperature.

Every job reads a landing folder of Parquet files with the raw table's
columns, processes what has landed (``availableNow``) and can be started
again at any time: the checkpoint folder remembers processed files and the
targets merge idempotently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.plans.listings import keyed_lines
from starmart.plans.staging import clean_travelers
from starmart.plans.weather import reading_rows
from starmart.schemas import KEYED_DOC_SCHEMA, LISTING_SCHEMA, PROVENANCE, WEATHER_SCHEMA
from starmart.sources import keyed_docs
from starmart.session import path_exists
from starmart.streaming.latest_log import LatestLog, run_available
from starmart.functions.text import is_valid_number

STATION_MONTH = ["city", "country", "latitude", "longitude", "dt"]

READING_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("dt", T.DateType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("uncertainty", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("dt_decade", T.IntegerType()),
    ]
)

LISTING_ROW_SCHEMA = T.StructType(
    [
        T.StructField("museum_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("fee", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("mid_order", T.LongType()),
    ]
)

ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


def _stream(spark: SparkSession, landing_dir: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_dir)


def _reading_rows(lines: DataFrame) -> DataFrame:
    """Readings with the decade of dt, the partition column of the log."""
    return reading_rows(lines).withColumn("dt_decade", (F.floor(F.year("dt") / 10) * 10).cast("int"))


def readings_log(spark: SparkSession, target_dir: str) -> LatestLog:
    """The current-readings target of a weather stream, partitioned by decade."""
    return LatestLog(
        spark,
        f"{target_dir}/readings",
        READING_SCHEMA,
        STATION_MONTH,
        ["loaded_at", "src_file", "temperature", "uncertainty"],
        partition_by="dt_decade",
    )


def current_readings_table(spark: SparkSession, target_dir: str) -> DataFrame:
    """The current reading per station-month held by a weather stream target."""
    return readings_log(spark, target_dir).current().select(
        *STATION_MONTH, "temperature", "uncertainty", "loaded_at"
    )


def ingest_weather(
    spark: SparkSession, landing_dir: str, target_dir: str, checkpoint_dir: str, max_files: int | None = None
) -> DataFrame:
    """Merge landed weather lines into the current-readings target and return it."""
    schema = T.StructType(WEATHER_SCHEMA.fields + PROVENANCE.fields)
    log = readings_log(spark, target_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.append(_reading_rows(batch), batch_id)

    run_available(_stream(spark, landing_dir, schema, max_files), checkpoint_dir, handle)
    return current_readings_table(spark, target_dir)


def ingest_listings(
    spark: SparkSession, landing_dir: str, target_dir: str, checkpoint_dir: str, max_files: int | None = None
) -> DataFrame:
    """Merge landed listing lines into the current-listing target and return it."""
    schema = T.StructType(LISTING_SCHEMA.fields + PROVENANCE.fields)
    log = LatestLog(
        spark, f"{target_dir}/listings", LISTING_ROW_SCHEMA, ["museum_name", "address"], ["loaded_at", "src_file", "mid_order"]
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.append(keyed_lines(batch).select(*LISTING_ROW_SCHEMA.fieldNames()), batch_id)

    run_available(_stream(spark, landing_dir, schema, max_files), checkpoint_dir, handle)
    return log.current().select("museum_name", "address", "rating", "review_count", "fee", "loaded_at")


def merge_traveler_docs(
    spark: SparkSession,
    landing_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    quarantine_dir: str,
    max_files: int | None = None,
) -> DataFrame:
    """Merge landed traveler documents into the staged traveler rows.

    Invalid bodies are appended to ``quarantine_dir`` with the batch id; a
    batch replayed after a failure appends its rows again, so read the
    quarantine with ``read_quarantine`` (one row per src_file).  A name's
    entry is replaced only by one later in (src_file, position) order, so a
    late file with an earlier name never overrides.  Returns five rows per
    name."""
    log = LatestLog(spark, f"{target_dir}/entries", ENTRY_SCHEMA, ["name"], ["src_file", "pos"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = keyed_docs.parse_docs(batch).persist()
        bad = parsed.where(~F.col("valid")).select("src_file", "loaded_at", "body", F.lit(batch_id).alias("batch_id"))
        bad.write.mode("append").parquet(quarantine_dir)
        log.append(keyed_docs.entries_of_parsed(parsed).select(*ENTRY_SCHEMA.fieldNames()), batch_id)
        parsed.unpersist()

    run_available(_stream(spark, landing_dir, KEYED_DOC_SCHEMA, max_files), checkpoint_dir, handle)
    return clean_travelers(log.current())


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Quarantined document bodies, one row per src_file however often a
    batch was replayed."""
    if not path_exists(spark, quarantine_dir):
        return spark.createDataFrame([], "src_file string, loaded_at timestamp, body string")
    rows = spark.read.parquet(quarantine_dir)
    return rows.groupBy("src_file").agg(F.max_by(F.struct("loaded_at", "body"), F.col("batch_id")).alias("q")).select(
        "src_file", "q.loaded_at", "q.body"
    )


def country_monthly_mean_stream(
    spark: SparkSession, landing_dir: str, target_dir: str, checkpoint_dir: str, max_files: int | None = None
) -> DataFrame:
    """Streaming mean temperature per (country, dt) over current readings.

    Each micro-batch merges its lines into the current readings, then
    recomputes only the (country, dt) groups it touched and appends their
    revised rows (a zero count when a group lost its last valid reading)
    numbered by the readings segment it wrote.  The result is the latest
    revision of each group."""
    schema = T.StructType(WEATHER_SCHEMA.fields + PROVENANCE.fields)
    log = readings_log(spark, target_dir)
    revisions_path = f"{target_dir}/revisions"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = _reading_rows(batch).persist()
        revision = log.append(rows, batch_id)
        touched = rows.select("country", "dt").distinct()
        # The decades a batch touches are bounded by the calendar; reading only
        # their partitions keeps each batch's cost close to the months it holds.
        decades = [r.dt_decade for r in rows.select("dt_decade").distinct().collect()]
        current = log.current(F.col("dt_decade").isin(decades)).join(touched, ["country", "dt"], "left_semi")
        valid = F.when(is_valid_number("temperature"), F.col("temperature"))
        revised = current.groupBy("country", "dt").agg(
            F.count(valid).alias("station_count"), F.avg(valid).alias("mean_temperature")
        )
        revised.withColumn("revision", F.lit(revision).cast("bigint")).write.mode("append").parquet(revisions_path)
        rows.unpersist()

    run_available(_stream(spark, landing_dir, schema, max_files), checkpoint_dir, handle)
    if not path_exists(spark, revisions_path):
        return spark.createDataFrame([], "country string, dt date, station_count bigint, mean_temperature double")
    revisions = spark.read.parquet(revisions_path)
    latest = revisions.groupBy("country", "dt").agg(
        F.max_by(F.struct("station_count", "mean_temperature"), F.col("revision")).alias("r")
    )
    return latest.select("country", "dt", "r.station_count", "r.mean_temperature").where(F.col("station_count") > 0)
