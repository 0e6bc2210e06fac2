"""The star schema: four staging tables, five dimensions and the museum fact.

Tables and their grain:

* ``city``        one row per distinct city of a staged museum, stamped with
                  the run country (a label; museums are not filtered by it);
* ``category``    one row per distinct first-listed category;
* ``traveler``    the five traveler types in document order;
* ``weather``     staged readings of the run month for known cities;
* ``museum``      staged museum x its category x each top traveler type;
* ``museum_fact`` museum row x each reading of its city that month.

City identity is the bare name and museum names are matched exactly, so
same-named cities multiply fact rows and ties on the top traveler count give
one museum row per tied type.  Ids are dense (1..N) in documented orders.

Joins are left to Catalyst and AQE, which broadcast a side only when its
measured size is under the threshold and otherwise sort-merge; AQE's skew
handling splits a hot city or name.  The one hinted broadcast is the traveler
dimension, which always holds five rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import logging
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from starmart.operators.keys import with_dense_ids
from starmart.plans import staging
from starmart.plans.staging import DEFAULT_COUNTRY, DEFAULT_DATE, as_date
from starmart.schemas import REQUIRED_COLUMNS, STAR_TABLE_DDL, STAR_TABLES, TRAVELER_TYPES, ddl_columns, table_schema
from starmart.session import checkpoint_root, path_exists, scratch_dir
from starmart.sources.raw_store import RawStore

FACT_COLUMNS = ddl_columns("museum_fact")


# ---------------------------------------------------------------- dimensions


def build_city_dim(staged_museums: DataFrame, country: str) -> DataFrame:
    """Distinct staged cities with dense ids by name, stamped with the run country."""
    cities = staged_museums.select(F.col("city").alias("city_name")).distinct()
    keyed = with_dense_ids(cities, "city_id", [F.col("city_name").asc_nulls_last()])
    return keyed.select("city_id", "city_name", F.lit(country).alias("country"))


def build_category_dim(staged_categories: DataFrame) -> DataFrame:
    """Distinct non-null first categories with dense ids by value."""
    cats = staged_categories.where(F.col("category").isNotNull()).select("category").distinct()
    return with_dense_ids(cats, "category_id", [F.col("category").asc_nulls_last()])


def build_traveler_dim(spark: SparkSession) -> DataFrame:
    """The five traveler types with ids 1..5 in document order."""
    rows = [(i + 1, t) for i, t in enumerate(TRAVELER_TYPES)]
    return spark.createDataFrame(rows, "type_id int, type string")


def build_traveler_dim_observed(staged_travelers: DataFrame) -> DataFrame:
    """Distinct staged traveler types with dense ids by value."""
    types = staged_travelers.where(F.col("type").isNotNull()).select("type").distinct()
    return with_dense_ids(types, "type_id", [F.col("type").asc_nulls_last()])


def build_weather_dim(staged_weather: DataFrame, city_dim: DataFrame, run_date: dt.date) -> DataFrame:
    """Staged readings of the run month for cities of the city dimension."""
    month = staged_weather.where(F.col("dt") == F.lit(run_date))
    joined = month.join(city_dim, month["city"] == city_dim["city_name"], "inner")
    return joined.select("city_id", F.col("dt").alias("weather_date"), F.col("averagetemperature").alias("weather"))


def top_traveler_types(staged_travelers: DataFrame) -> DataFrame:
    """Per name, every type whose count equals the name's largest count.

    Ties give several rows and all-zero lists five; a name with no valid
    count gives one row with a null traveler.  Each name has exactly five
    staged rows, so the window's groups are small whatever the data size.
    """
    largest = F.max("number").over(Window.partitionBy("museum"))
    with_max = staged_travelers.withColumn("__max", largest)
    kept = with_max.where(
        (F.col("number") == F.col("__max")) | (F.col("__max").isNull() & (F.col("type") == TRAVELER_TYPES[0]))
    )
    return kept.select("museum", F.when(F.col("__max").isNotNull(), F.col("type")).alias("traveler"))


def museum_rows(
    staged_museums: DataFrame,
    staged_categories: DataFrame,
    staged_travelers: DataFrame,
    category_dim: DataFrame,
    city_dim: DataFrame,
) -> DataFrame:
    """Staged museums x their category x each top traveler type, without ids."""
    cats = staged_categories.where(F.col("category").isNotNull()).join(category_dim, "category")
    s = staged_museums.alias("s")
    with_cat = s.join(cats.alias("c"), F.col("s.museumname") == F.col("c.museum"), "inner")
    with_city = with_cat.join(city_dim.alias("d"), F.col("s.city") == F.col("d.city_name"), "inner")
    top = top_traveler_types(staged_travelers).alias("t")
    with_top = with_city.join(top, F.col("s.museumname") == F.col("t.museum"), "left")
    return with_top.select(
        F.col("s.museumname").alias("museum_name"),
        F.col("c.category_id").alias("category_id"),
        F.col("s.address").alias("full_address"),
        F.col("d.city_id").alias("city_id"),
        F.col("s.rating").alias("rating"),
        F.col("t.traveler").alias("traveler"),
    )


def build_museum_dim(
    staged_museums: DataFrame,
    staged_categories: DataFrame,
    staged_travelers: DataFrame,
    category_dim: DataFrame,
    city_dim: DataFrame,
) -> DataFrame:
    """Staged museums x their category x each top traveler type, with dense ids."""
    rows = museum_rows(staged_museums, staged_categories, staged_travelers, category_dim, city_dim)
    order = [F.col(c).asc_nulls_last() for c in rows.columns]
    return with_dense_ids(rows, "museum_id", order)


def fact_rows(museum_dim: DataFrame, weather_dim: DataFrame, traveler_dim: DataFrame, run_date: dt.date) -> DataFrame:
    """Museum rows x their city's readings of the month (or one null row), without ids."""
    m = museum_dim.alias("m")
    w = weather_dim.alias("w")
    with_weather = m.join(w, F.col("m.city_id") == F.col("w.city_id"), "left")
    t = F.broadcast(traveler_dim).alias("t")
    with_type = with_weather.join(t, F.col("m.traveler") == F.col("t.type"), "left")
    return with_type.select(
        F.col("m.museum_id").alias("museum_id"),
        F.col("m.category_id").alias("category_id"),
        F.col("m.city_id").alias("city_id"),
        F.col("m.rating").alias("rating"),
        F.col("w.weather").alias("weather"),
        F.col("t.type_id").alias("traveler_type_id"),
        F.lit(run_date).alias("date"),
    )


def build_fact(museum_dim: DataFrame, weather_dim: DataFrame, traveler_dim: DataFrame, run_date: dt.date) -> DataFrame:
    """Fact rows with dense ids in the order of (museum_id, weather)."""
    rows = fact_rows(museum_dim, weather_dim, traveler_dim, run_date)
    keyed = with_dense_ids(rows, "fact_id", [F.col("museum_id").asc_nulls_last(), F.col("weather").asc_nulls_last()])
    return keyed.select(*FACT_COLUMNS)


# ---------------------------------------------------------------- lazy model


@dataclass
class StagedSources:
    """The four staged sources the star schema is built from."""

    museums: DataFrame
    weather: DataFrame
    categories: DataFrame
    travelers: DataFrame

    @classmethod
    def from_raw(cls, spark: SparkSession, source_dir: str, country: str, run_date: dt.date) -> "StagedSources":
        return cls(
            museums=staging.staged_museums(spark, source_dir),
            weather=staging.staged_weather(spark, source_dir, country, run_date),
            categories=staging.staged_categories(spark, source_dir),
            travelers=staging.staged_travelers(spark, source_dir),
        )

    @classmethod
    def from_store(cls, store: RawStore, country: str, run_date: dt.date, quarantine_dir: str) -> "StagedSources":
        """Stage the tables of a raw store; documents that can't be parsed are set
        aside with their src_file, one folder per set, in ``quarantine_dir``."""

        def latest(dataset: str) -> DataFrame:
            docs = store.table(f"{dataset}_docs")
            return staging.set_aside_invalid(docs, f"{quarantine_dir}/{dataset}")

        return cls(
            museums=staging.clean_museums(store.table("museum_listings")),
            weather=staging.clean_weather(store.table("weather_readings"), country, run_date),
            categories=staging.clean_categories(latest("category")),
            travelers=staging.clean_travelers(latest("traveler")),
        )

    def materialized(self) -> "CheckpointedSources":
        """The staged sources, each checkpointed on first use and only once,
        so dimensions built from them never parse the raw inputs again and a
        query never stages an input it does not use."""
        return CheckpointedSources(self)


class CheckpointedSources:
    """Staged sources checkpointed lazily; one lock per source lets
    independent dimensions checkpoint their inputs side by side."""

    _NAMES = ("museums", "weather", "categories", "travelers")

    def __init__(self, staged: StagedSources):
        self._staged = staged
        self._done: dict[str, DataFrame] = {}
        self._locks = {name: threading.Lock() for name in self._NAMES}

    def _get(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._done:
                df = getattr(self._staged, name)
                checkpoint_root(df.sparkSession)
                self._done[name] = df.checkpoint(eager=True)
        return self._done[name]

    @property
    def museums(self) -> DataFrame:
        return self._get("museums")

    @property
    def weather(self) -> DataFrame:
        return self._get("weather")

    @property
    def categories(self) -> DataFrame:
        return self._get("categories")

    @property
    def travelers(self) -> DataFrame:
        return self._get("travelers")


@dataclass
class StarModel:
    """Lazily built dimensions and fact over staged sources."""

    staged: StagedSources | CheckpointedSources
    country: str
    run_date: dt.date
    spark: SparkSession
    _cache: dict = field(default_factory=dict)

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def city(self) -> DataFrame:
        return self._get("city", lambda: build_city_dim(self.staged.museums, self.country))

    @property
    def category(self) -> DataFrame:
        return self._get("category", lambda: build_category_dim(self.staged.categories))

    @property
    def traveler(self) -> DataFrame:
        return self._get("traveler", lambda: build_traveler_dim(self.spark))

    @property
    def weather(self) -> DataFrame:
        return self._get("weather", lambda: build_weather_dim(self.staged.weather, self.city, self.run_date))

    def _prefetch(self, *names: str) -> None:
        """Build independent dimensions side by side (each is a checkpoint job)."""
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            for future in [pool.submit(getattr, self, n) for n in names]:
                future.result()

    @property
    def museum(self) -> DataFrame:
        if "museum" not in self._cache:
            self._prefetch("city", "category")
        return self._get(
            "museum",
            lambda: build_museum_dim(
                self.staged.museums, self.staged.categories, self.staged.travelers, self.category, self.city
            ),
        )

    @property
    def museum_fact(self) -> DataFrame:
        return self._get("museum_fact", lambda: build_fact(self.museum, self.weather, self.traveler, self.run_date))


def star_model(spark: SparkSession, source_dir: str, country: str, run_date: dt.date | str) -> StarModel:
    """Dimensions and fact over the staged sources, built lazily; the staged
    sources are checkpointed first so each raw input is parsed once."""
    d = as_date(run_date)
    return StarModel(StagedSources.from_raw(spark, source_dir, country, d).materialized(), country, d, spark)


def dim_city(spark: SparkSession, source_dir: str, country: str = DEFAULT_COUNTRY, output_dir: str | None = None) -> DataFrame:
    """The city dimension built from the raw listings; stored as table ``city`` and returned as stored."""
    return staging.store_table(build_city_dim(staging.staged_museums(spark, source_dir), country), output_dir, "city")


def dim_category(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The category dimension built from the raw category documents; stored as table ``category`` and returned as stored."""
    return staging.store_table(build_category_dim(staging.staged_categories(spark, source_dir)), output_dir, "category")


def dim_traveler(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fixed five-type traveler dimension."""
    return build_traveler_dim(spark)


def dim_traveler_observed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The traveler dimension of the types found in the staged traveler rows."""
    return build_traveler_dim_observed(staging.staged_travelers(spark, source_dir))


def dim_weather(
    spark: SparkSession, source_dir: str, country: str = DEFAULT_COUNTRY, run_date: dt.date | str = DEFAULT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """The weather dimension for a country and run month; stored as table ``weather`` and returned as stored."""
    return staging.store_table(star_model(spark, source_dir, country, run_date).weather, output_dir, "weather")


def dim_museum(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The museum dimension for the default country and run month; stored as table ``museum`` and returned as stored."""
    return staging.store_table(star_model(spark, source_dir, DEFAULT_COUNTRY, DEFAULT_DATE).museum, output_dir, "museum")


def museum_fact(
    spark: SparkSession, source_dir: str, country: str = DEFAULT_COUNTRY, run_date: dt.date | str = DEFAULT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """The museum fact table for a country and run month; stored as table ``museum_fact`` and returned as stored."""
    return staging.store_table(star_model(spark, source_dir, country, run_date).museum_fact, output_dir, "museum_fact")


def null_audit(fact: DataFrame) -> DataFrame:
    """Fact rows with a null in any column after fact_id (NaN is not null)."""
    cols = FACT_COLUMNS[1:]
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    return fact.where(any_null)


def fact_null_audit(
    spark: SparkSession, source_dir: str, country: str = DEFAULT_COUNTRY, run_date: dt.date | str = DEFAULT_DATE
) -> DataFrame:
    """Fact rows with a null in any column after fact_id."""
    return null_audit(star_model(spark, source_dir, country, run_date).museum_fact)


def museums_without_weather(
    spark: SparkSession, source_dir: str, country: str = DEFAULT_COUNTRY, run_date: dt.date | str = DEFAULT_DATE
) -> DataFrame:
    """Museum rows whose city has no reading for the run month."""
    model = star_model(spark, source_dir, country, run_date)
    missing = model.museum.join(model.weather.select("city_id"), "city_id", "left_anti")
    return missing.join(model.city, "city_id").select("museum_id", "museum_name", "city_id", "city_name")


def fact_city_rollup(
    spark: SparkSession, source_dir: str, country: str = DEFAULT_COUNTRY, run_date: dt.date | str = DEFAULT_DATE
) -> DataFrame:
    """Per city: fact rows, distinct museums, mean rating, mean temperature."""
    model = star_model(spark, source_dir, country, run_date)
    valid_weather = F.when(~F.isnan("weather"), F.col("weather"))
    per_city = model.museum_fact.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.countDistinct("museum_id").alias("museums"),
        F.avg("rating").alias("mean_rating"),
        F.avg(valid_weather).alias("mean_weather"),
    )
    return per_city.join(model.city, "city_id").select(
        "city_id", "city_name", "fact_rows", "museums", "mean_rating", "mean_weather"
    )


def top_traveler_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city and traveler type: museum rows with that type on top."""
    model = star_model(spark, source_dir, DEFAULT_COUNTRY, DEFAULT_DATE)
    rows = model.museum.where(F.col("traveler").isNotNull()).join(model.city, "city_id")
    return rows.groupBy("city_name", "traveler").agg(F.count(F.lit(1)).alias("museum_rows"))


def museum_fact_history(
    spark: SparkSession,
    source_dir: str,
    country: str = DEFAULT_COUNTRY,
    since: dt.date | str = DEFAULT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Fact rows for every month of staged weather from ``since`` on, stored
    as Parquet partitioned by date (in ``output_dir``, or a new folder under
    the checkpoint root) and read back."""
    target = output_dir or scratch_dir(spark, "fact-history")
    write_fact_history(build_fact_history(spark, source_dir, country, since), target)
    return spark.read.schema(_HISTORY_SCHEMA).parquet(target).select(*_HISTORY_SCHEMA.fieldNames())


_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("museum_id", T.IntegerType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("city_id", T.IntegerType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("weather", T.DoubleType()),
        T.StructField("traveler_type_id", T.IntegerType()),
        T.StructField("date", T.DateType()),
    ]
)


def build_fact_history(
    spark: SparkSession, source_dir: str, country: str = DEFAULT_COUNTRY, since: dt.date | str = DEFAULT_DATE
) -> DataFrame:
    """Fact rows for every month of staged weather from ``since`` on.

    The months are the distinct dates of the staged weather, a set bounded by
    the calendar (months since ``since``, plus the few mid-month dates), so it
    is gathered once as a scalar subquery and exploded per city.  Each
    (city, month) then takes its readings by an equi-join, or one null row.
    """
    model = star_model(spark, source_dir, country, since)
    weather = model.staged.weather
    months = weather.select(F.array_sort(F.collect_set("dt"))).scalar()
    city_months = model.city.select("city_id", "city_name", F.explode(months).alias("date"))
    readings = weather.select(
        F.col("city").alias("r_city"), F.col("dt").alias("r_dt"), F.col("averagetemperature").alias("weather")
    )
    cm = city_months.join(
        readings,
        (city_months["city_name"] == readings["r_city"]) & (city_months["date"] == readings["r_dt"]),
        "left",
    ).select("city_id", "date", "weather")
    m = model.museum.alias("m")
    t = F.broadcast(model.traveler).alias("t")
    rows = m.join(cm.alias("cm"), "city_id").join(t, F.col("m.traveler") == F.col("t.type"), "left")
    return rows.select(
        F.col("m.museum_id").alias("museum_id"),
        F.col("m.category_id").alias("category_id"),
        F.col("city_id"),
        F.col("m.rating").alias("rating"),
        F.col("cm.weather").alias("weather"),
        F.col("t.type_id").alias("traveler_type_id"),
        F.col("cm.date").alias("date"),
    )


def write_fact_history(history: DataFrame, path: str) -> None:
    """Store the fact history as Parquet, one folder per date."""
    history.hint("rebalance", "date").write.mode("errorifexists").partitionBy("date").parquet(path)


# ---------------------------------------------------------------- warehouse


def guard_required(df: DataFrame, table: str) -> DataFrame:
    """Select a table's columns by name, cast to its types, and fail on a null
    in a required column (Parquet tables do not enforce NOT NULL)."""
    schema = table_schema(table)
    required = set(REQUIRED_COLUMNS.get(table, ()))
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if f.name in required:
            c = F.coalesce(c, F.raise_error(F.lit(f"null in required column {table}.{f.name}")).cast(f.dataType))
        cols.append(c.alias(f.name))
    return df.select(*cols)


STAGES = (
    ("staging", ("staging_museum", "staging_weather", "staging_category", "staging_traveler")),
    ("dimensions", ("city", "category", "traveler")),
    ("lookups", ("weather", "museum")),
    ("fact", ("museum_fact",)),
)

#: Names the record that shows a run's tables to readers.
PUBLISHED = "published"
#: Names the record that closes a run, so that the next one starts anew.
FINISHED = "finished"

_LOG_SCHEMA = "run_key string, run_id string, stage string, locations string, finished_at timestamp"


def database_for(root: str) -> str:
    """Catalog database of a warehouse root: its own, so builds in different
    roots never replace each other's catalog tables."""
    return "starmart_" + hashlib.sha256(root.rstrip("/").encode("utf-8")).hexdigest()[:12]


class StarWarehouse:
    """Durable storage of the ten tables under one root folder.

    Every stage writes each of its tables to a new folder that no other run
    uses; only after all its writes have committed is a record appended to the
    stage log, and a restart with the same parameters skips the stages recorded
    there.  When all stages are done, one last record names the folders of all
    ten tables and so publishes them together: until then readers see the tables
    of the run before, whole, and never an empty or half-written one.  Catalog
    tables (in ``database``) are pointed at the published folders.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or database_for(self.root)
        self.log_path = f"{self.root}/stage_log"

    # -- catalog
    def _ensure_database(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/catalog'")

    def published(self) -> dict[str, str]:
        """The folder of each table as last published; empty before the first time."""
        if not path_exists(self.spark, self.log_path):
            return {}
        log = self.spark.read.schema(_LOG_SCHEMA).json(self.log_path).where(F.col("stage") == PUBLISHED)
        latest = log.agg(F.max_by("locations", "finished_at")).first()[0]
        return json.loads(latest) if latest else {}

    def publish(self, run_key: str, run_id: str, locations: dict[str, str]) -> None:
        """Show these tables to readers, all at once; tables not named become empty."""
        empty = f"{self.root}/tables/{run_id}/empty-{uuid.uuid4().hex[:8]}"
        self._record(run_key, run_id, PUBLISHED, {t: locations.get(t, f"{empty}/{t}") for t in STAR_TABLES})
        self.finish(run_key, run_id)

    def finish(self, run_key: str, run_id: str) -> None:
        """Bring the catalog up to the published tables and close the run."""
        self.sync_catalog()
        self._record(run_key, run_id, FINISHED, {})

    def sync_catalog(self) -> None:
        """Point the catalog's tables at the published folders, also after a stop in between.

        Existing tables are moved, not dropped, so a query never finds one missing."""
        if locations := self.published():
            self._ensure_database()
        for table, location in locations.items():
            name = f"`{self.database}`.`{table}`"
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({STAR_TABLE_DDL[table]}) USING parquet LOCATION '{location}'")
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")

    def table(self, name: str) -> DataFrame:
        """A table as last published, with no rows before the first time."""
        if not (locations := self.published()):
            return self.spark.createDataFrame([], table_schema(name))
        if not path_exists(self.spark, locations[name]):
            return self.spark.createDataFrame([], table_schema(name))
        return self.read_location(name, locations[name])

    # -- stage log
    def unfinished_run(self, run_key: str) -> tuple[str | None, dict[str, dict[str, str]]]:
        """The latest run with these parameters if it stopped before it was
        closed, with the stages it completed; (None, {}) when there is none."""
        if not path_exists(self.spark, self.log_path):
            return None, {}
        log = self.spark.read.schema(_LOG_SCHEMA).json(self.log_path).where(F.col("run_key") == run_key)
        # Only the latest run's few stage records reach the driver.
        latest = log.agg(F.max_by("run_id", "finished_at")).first()[0]
        if latest is None:
            return None, {}
        rows = log.where(F.col("run_id") == latest).collect()
        stages = {r["stage"]: json.loads(r["locations"]) for r in rows}
        if FINISHED in stages:
            return None, {}
        return latest, stages

    def write_stage(self, run_key: str, run_id: str, stage: str, tables: dict[str, DataFrame]) -> dict[str, str]:
        """Write a stage's tables to new folders, then record the stage.

        The tables of one stage do not depend on each other, so their write
        jobs are submitted together and Spark schedules them side by side."""
        attempt = uuid.uuid4().hex[:8]
        locations = {name: f"{self.root}/tables/{run_id}/{stage}-{attempt}/{name}" for name in tables}

        def write(name: str) -> None:
            guard_required(tables[name], name).write.mode("errorifexists").parquet(locations[name])

        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            for future in [pool.submit(write, name) for name in tables]:
                future.result()
        self._record(run_key, run_id, stage, locations)
        return locations

    def _record(self, run_key: str, run_id: str, stage: str, locations: dict[str, str]) -> None:
        record = [(run_key, run_id, stage, json.dumps(locations), dt.datetime.now(dt.timezone.utc))]
        self.spark.createDataFrame(record, _LOG_SCHEMA).coalesce(1).write.mode("append").json(self.log_path)

    def append(self, table: str, df: DataFrame) -> None:
        """``INSERT INTO`` a catalog table, matching columns by name and
        failing on a null in a required column."""
        guard_required(df, table).write.insertInto(f"`{self.database}`.`{table}`")

    def read_location(self, table: str, location: str) -> DataFrame:
        schema = table_schema(table)
        return self.spark.read.schema(schema).parquet(location)


def run_key_for(source_dir: str, country: str, run_date: dt.date) -> str:
    """Stable key of a build's parameters, naming its stage-log records and folders."""
    text = json.dumps([source_dir, country, run_date.isoformat()])
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


@dataclass
class StarRun:
    """Result of a star build: the tables as stored and the quality reports
    taken during the run (row counts after staging and after modelling, and
    the number of fact rows with a null)."""

    warehouse: StarWarehouse
    locations: dict[str, str]
    stages_run: list[str]
    reports: dict[str, object] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        return self.warehouse.read_location(name, self.locations[name])

    @property
    def museum_fact(self) -> DataFrame:
        return self.table("museum_fact")

    def row_counts(self, tables=STAR_TABLES) -> DataFrame:
        return row_counts({t: self.table(t) for t in tables if t in self.locations})

    def null_audit(self) -> DataFrame:
        return null_audit(self.museum_fact)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each table, zero counts included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_star(
    spark: SparkSession,
    source_dir: str,
    warehouse_root: str,
    country: str = DEFAULT_COUNTRY,
    run_date: dt.date | str = DEFAULT_DATE,
    stop_after: str | None = None,
    database: str | None = None,
    report: bool = True,
    staged_sources: Callable[[], StagedSources] | None = None,
) -> StarRun:
    """Full refresh of the ten tables, resumable stage by stage.

    A run that stopped before its last stage is continued by the next call
    with the same (source, country, date): the stages its log records are not
    redone.  Otherwise, including after a finished run, the call is a new full
    refresh; other parameters always start over from staging.  The ten tables are
    published together at the end; until then readers keep the ones before.
    ``stop_after`` ends the run after the named stage, unpublished.  With ``report`` the row counts after staging and after
    modelling and the number of fact rows with a null are logged and kept in
    ``reports``.  ``database`` defaults to one of the warehouse root's own.
    ``staged_sources`` replaces the raw tables under ``source_dir``, which then
    only names the source; it is called if staging has to run.
    """
    d = as_date(run_date)
    wh = StarWarehouse(spark, warehouse_root, database)
    key = run_key_for(source_dir, country, d)
    run_id, done = wh.unfinished_run(key)
    run_id = run_id or f"{key}-{uuid.uuid4().hex[:8]}"
    wh.sync_catalog()
    locations: dict[str, str] = {}
    for stage_locs in done.values():
        locations.update(stage_locs)
    ran: list[str] = []
    reports: dict[str, object] = {}

    def stored(name: str) -> DataFrame:
        return wh.read_location(name, locations[name])

    for stage, _tables in STAGES:
        if stage in done:
            if stop_after == stage:
                break
            continue
        if stage == "staging":
            staged = staged_sources() if staged_sources else StagedSources.from_raw(spark, source_dir, country, d)
            tables = {
                "staging_museum": staged.museums,
                "staging_weather": staged.weather,
                "staging_category": staged.categories,
                "staging_traveler": staged.travelers,
            }
        elif stage == "dimensions":
            tables = {
                "city": build_city_dim(stored("staging_museum"), country),
                "category": build_category_dim(stored("staging_category")),
                "traveler": build_traveler_dim(spark),
            }
        elif stage == "lookups":
            tables = {
                "weather": build_weather_dim(stored("staging_weather"), stored("city"), d),
                "museum": build_museum_dim(
                    stored("staging_museum"),
                    stored("staging_category"),
                    stored("staging_traveler"),
                    stored("category"),
                    stored("city"),
                ),
            }
        else:
            tables = {"museum_fact": build_fact(stored("museum"), stored("weather"), stored("traveler"), d)}
        locations.update(wh.write_stage(key, run_id, stage, tables))
        ran.append(stage)
        if report and stage in ("staging", "fact"):
            _report(wh, locations, stage, reports)
        if stop_after == stage:
            break
    if stop_after is None and PUBLISHED in done:
        wh.finish(key, run_id)
    elif stop_after is None:
        wh.publish(key, run_id, locations)
    return StarRun(wh, locations, ran, reports)


_LOG = logging.getLogger("starmart.star")


def _report(wh: StarWarehouse, locations: dict[str, str], stage: str, reports: dict) -> None:
    """Row counts of the tables written so far (one small job), and after the
    fact stage the number of fact rows with a null; logged and kept."""
    names = [t for t in STAR_TABLES if t in locations]
    if stage == "staging":
        names = [t for t in names if t.startswith("staging_")]
    else:
        names = [t for t in names if not t.startswith("staging_")]
    counts = {r.table_name: r.row_count for r in row_counts({t: wh.read_location(t, locations[t]) for t in names}).collect()}
    reports[f"row_counts_after_{stage}"] = counts
    _LOG.info("row counts after %s: %s", stage, counts)
    if stage == "fact":
        nulls = null_audit(wh.read_location("museum_fact", locations["museum_fact"])).count()
        reports["fact_rows_with_null"] = nulls
        _LOG.info("fact rows with a null: %d", nulls)


def build_star(
    spark: SparkSession,
    source_dir: str,
    country: str = DEFAULT_COUNTRY,
    run_date: dt.date | str = DEFAULT_DATE,
    warehouse_root: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Full refresh from the raw tables to the ten tables; returns museum_fact."""
    root = warehouse_root or scratch_dir(spark, "warehouse")
    return run_star(spark, source_dir, root, country, run_date, database=database).museum_fact


def build_star_from_files(
    spark: SparkSession,
    files: DataFrame,
    store_root: str,
    warehouse_root: str,
    country: str = DEFAULT_COUNTRY,
    run_date: dt.date | str = DEFAULT_DATE,
) -> StarRun:
    """Full refresh of the ten tables from original CSV and JSON files.

    ``files`` lists them (table, path, src_file, loaded_at).  Those not yet in the raw
    store at ``store_root`` are loaded into it, and the tables are built from all it holds.
    How lines are spread over files, and the order of reading, do not matter.
    """
    store, d = RawStore(spark, store_root), as_date(run_date)
    store.load(files)
    source = f"{store.root}#{len(store.loads())}"
    aside = f"{store.root}/set-aside/{uuid.uuid4().hex}"
    staged = lambda: StagedSources.from_store(store, country, d, aside)
    return run_star(spark, source, warehouse_root, country, d, staged_sources=staged)


def star_row_counts(
    spark: SparkSession, source_dir: str, country: str = DEFAULT_COUNTRY, run_date: dt.date | str = DEFAULT_DATE
) -> DataFrame:
    """Row count of each of the ten tables after a full refresh."""
    return run_star(spark, source_dir, scratch_dir(spark, "warehouse"), country, run_date, report=False).row_counts()


def sample_rows(tables: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """Up to ``n`` rows of each table as JSON objects keyed by column name."""
    parts = []
    for name, df in tables.items():
        as_json = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
        parts.append(df.limit(n).select(F.lit(name).alias("table_name"), as_json.alias("row_json")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_sample_rows(
    spark: SparkSession,
    source_dir: str,
    n: int = 5,
    country: str = DEFAULT_COUNTRY,
    run_date: dt.date | str = DEFAULT_DATE,
) -> DataFrame:
    """Up to n rows of each of the ten tables of a full refresh, as JSON objects."""
    run = run_star(spark, source_dir, scratch_dir(spark, "warehouse"), country, run_date, report=False)
    return sample_rows({t: run.table(t) for t in STAR_TABLES}, n)


def rerun_star_new_date(
    spark: SparkSession,
    source_dir: str,
    country: str = DEFAULT_COUNTRY,
    first_date: dt.date | str = DEFAULT_DATE,
    second_date: dt.date | str = dt.date(2012, 11, 1),
) -> DataFrame:
    """Refresh for ``first_date``, then again for ``second_date`` in the same
    warehouse; the second run replaces all ten tables."""
    root = scratch_dir(spark, "warehouse")
    run_star(spark, source_dir, root, country, first_date)
    run_star(spark, source_dir, root, country, second_date)
    return StarWarehouse(spark, root).table("museum_fact")


def resume_star_after_stop(
    spark: SparkSession,
    source_dir: str,
    country: str = DEFAULT_COUNTRY,
    run_date: dt.date | str = DEFAULT_DATE,
    stop_after: str = "dimensions",
) -> DataFrame:
    """A refresh stopped after one stage and started again: the second start
    resumes from the stage log and ends with the tables of a full run."""
    root = scratch_dir(spark, "warehouse")
    run_star(spark, source_dir, root, country, run_date, stop_after=stop_after)
    return run_star(spark, source_dir, root, country, run_date).museum_fact


def write_clustered_star(
    spark: SparkSession,
    source_dir: str,
    country: str = DEFAULT_COUNTRY,
    run_date: dt.date | str = DEFAULT_DATE,
    buckets: int | None = None,
    database: str | None = None,
) -> DataFrame:
    """Store city, weather, museum and museum_fact bucketed and sorted by their
    declared keys, so joins on city_id read co-located buckets with no
    exchange; returns museum_fact read back from the catalog."""
    root = scratch_dir(spark, "clustered")
    run = run_star(spark, source_dir, f"{root}/warehouse", country, run_date)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    database = database or database_for(root)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}/catalog'")
    layout = {
        "city": ("city_name", "city_name"),
        "weather": ("city_id", "weather_date"),
        "museum": ("city_id", "museum_name"),
        "museum_fact": ("city_id", "museum_id"),
    }
    for table, (bucket_col, sort_col) in layout.items():
        write_clustered(run.table(table), f"{database}.{table}", bucket_col, sort_col, n, f"{root}/{table}")
    return spark.table(f"{database}.museum_fact")


def write_clustered(df: DataFrame, table: str, bucket_by: str, sort_by: str, buckets: int, path: str) -> None:
    """Store ``df`` as a catalog table at ``path``, hashed into ``buckets``
    by ``bucket_by`` and sorted by ``sort_by`` inside each bucket.  Joins and
    aggregations on the bucket column then read co-located buckets with no
    exchange, and the sort gives Parquet min/max skipping on ``sort_by``."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    df.write.format("parquet").option("path", path).bucketBy(buckets, bucket_by).sortBy(sort_by).saveAsTable(table)


def load_staging(
    spark: SparkSession, staged: dict[str, DataFrame], warehouse_root: str, run_label: str = "bulk-load"
) -> StarRun:
    """Reset the ten tables and load the four staging tables from DataFrames
    (for example from ``exports.load_staging_tables``), guarded by name."""
    wh = StarWarehouse(spark, warehouse_root)
    key = hashlib.sha256(f"{run_label}-{uuid.uuid4().hex}".encode()).hexdigest()[:16]
    locations = wh.write_stage(key, key, "staging", staged)
    wh.publish(key, key, locations)
    return StarRun(wh, locations, ["staging"])


# ---------------------------------------------------------------- results stated in SQL
# Plain SQL (DuckDB dialect) stating the star tables for the default country
# and run date, over the raw tables registered as views under their names.


def _star_sql_ctes(run_date: str = "2012-10-01") -> str:
    from starmart.plans.staging import STAGED_CATEGORIES_SQL, STAGED_MUSEUMS_SQL, STAGED_TRAVELERS_SQL, STAGED_WEATHER_SQL

    return f"""
WITH staged_museums AS ({STAGED_MUSEUMS_SQL}),
staged_weather AS ({STAGED_WEATHER_SQL}),
staged_categories AS ({STAGED_CATEGORIES_SQL}),
staged_travelers AS ({STAGED_TRAVELERS_SQL}),
city AS (
  SELECT CAST(row_number() OVER (ORDER BY city) AS INTEGER) AS city_id, city AS city_name, 'United States' AS country
  FROM (SELECT DISTINCT city FROM staged_museums)),
category AS (
  SELECT CAST(row_number() OVER (ORDER BY category) AS INTEGER) AS category_id, category
  FROM (SELECT DISTINCT category FROM staged_categories WHERE category IS NOT NULL)),
traveler(type_id, type) AS (VALUES (1, 'families'), (2, 'couples'), (3, 'solo'), (4, 'business'), (5, 'friends')),
weather AS (
  SELECT c.city_id, w.dt AS weather_date, w.averagetemperature AS weather
  FROM staged_weather w JOIN city c ON w.city = c.city_name WHERE w.dt = DATE '{run_date}'),
top AS (
  SELECT museum, CASE WHEN m IS NOT NULL THEN type END AS traveler
  FROM (SELECT *, max(number) OVER (PARTITION BY museum) AS m FROM staged_travelers)
  WHERE number = m OR (m IS NULL AND type = 'families')),
museum_rows AS (
  SELECT s.museumname AS museum_name, cat.category_id, s.address AS full_address, c.city_id, s.rating, t.traveler
  FROM staged_museums s
  JOIN staged_categories sc ON s.museumname = sc.museum AND sc.category IS NOT NULL
  JOIN category cat ON sc.category = cat.category
  JOIN city c ON s.city = c.city_name
  LEFT JOIN top t ON s.museumname = t.museum),
museum AS (
  SELECT CAST(row_number() OVER (ORDER BY museum_name NULLS LAST, category_id NULLS LAST, full_address NULLS LAST,
                                          city_id NULLS LAST, rating NULLS LAST, traveler NULLS LAST) AS INTEGER) AS museum_id, *
  FROM museum_rows),
fact_rows AS (
  SELECT m.museum_id, m.category_id, m.city_id, m.rating, w.weather, tr.type_id AS traveler_type_id, DATE '{run_date}' AS date
  FROM museum m LEFT JOIN weather w ON m.city_id = w.city_id LEFT JOIN traveler tr ON m.traveler = tr.type),
museum_fact AS (
  SELECT CAST(row_number() OVER (ORDER BY museum_id, weather NULLS LAST) AS INTEGER) AS fact_id, * FROM fact_rows)
"""


STAR_SQL_CTES = _star_sql_ctes()

CATEGORY_DIMENSION_SQL = STAR_SQL_CTES + "SELECT category_id, category FROM category"

WEATHER_DIMENSION_SQL = STAR_SQL_CTES + "SELECT city_id, weather_date, weather FROM weather"

MUSEUM_DIMENSION_SQL = STAR_SQL_CTES + (
    "SELECT museum_id, museum_name, category_id, full_address, city_id, rating, traveler FROM museum"
)

MUSEUM_FACT_SQL = STAR_SQL_CTES + (
    "SELECT fact_id, museum_id, category_id, city_id, rating, weather, traveler_type_id, date FROM museum_fact"
)

# The fact after a refresh for the second run date (staged weather from the
# first date on already holds that month).
MUSEUM_FACT_SECOND_DATE_SQL = _star_sql_ctes("2012-11-01") + (
    "SELECT fact_id, museum_id, category_id, city_id, rating, weather, traveler_type_id, date FROM museum_fact"
)

FACT_NULL_AUDIT_SQL = MUSEUM_FACT_SQL + """
WHERE museum_id IS NULL OR category_id IS NULL OR city_id IS NULL OR rating IS NULL OR weather IS NULL
   OR traveler_type_id IS NULL OR date IS NULL
"""

MUSEUMS_WITHOUT_WEATHER_SQL = STAR_SQL_CTES + """
SELECT m.museum_id, m.museum_name, m.city_id, c.city_name
FROM museum m JOIN city c ON m.city_id = c.city_id
WHERE m.city_id NOT IN (SELECT city_id FROM weather)
"""

FACT_CITY_ROLLUP_SQL = STAR_SQL_CTES + """
SELECT f.city_id, c.city_name, count(*) AS fact_rows, count(DISTINCT f.museum_id) AS museums,
       avg(f.rating) AS mean_rating, avg(CASE WHEN NOT isnan(f.weather) THEN f.weather END) AS mean_weather
FROM museum_fact f JOIN city c ON f.city_id = c.city_id GROUP BY f.city_id, c.city_name
"""

TOP_TRAVELER_BY_CITY_SQL = STAR_SQL_CTES + """
SELECT c.city_name, m.traveler, count(*) AS museum_rows
FROM museum m JOIN city c ON m.city_id = c.city_id WHERE m.traveler IS NOT NULL GROUP BY c.city_name, m.traveler
"""

STAR_ROW_COUNTS_SQL = STAR_SQL_CTES + """
SELECT 'staging_category' AS table_name, count(*) AS row_count FROM staged_categories
UNION ALL SELECT 'staging_traveler', count(*) FROM staged_travelers
UNION ALL SELECT 'staging_weather', count(*) FROM staged_weather
UNION ALL SELECT 'staging_museum', count(*) FROM staged_museums
UNION ALL SELECT 'city', count(*) FROM city
UNION ALL SELECT 'category', count(*) FROM category
UNION ALL SELECT 'traveler', count(*) FROM traveler
UNION ALL SELECT 'weather', count(*) FROM weather
UNION ALL SELECT 'museum', count(*) FROM museum
UNION ALL SELECT 'museum_fact', count(*) FROM museum_fact
"""

MUSEUM_FACT_HISTORY_SQL = STAR_SQL_CTES + """
, months AS (SELECT DISTINCT dt FROM staged_weather),
city_months AS (SELECT c.city_id, c.city_name, m.dt AS date FROM city c, months m),
readings AS (SELECT cm.city_id, cm.date, w.averagetemperature AS weather
             FROM city_months cm LEFT JOIN staged_weather w ON w.city = cm.city_name AND w.dt = cm.date)
SELECT m.museum_id, m.category_id, m.city_id, m.rating, r.weather, tr.type_id AS traveler_type_id, r.date
FROM museum m JOIN readings r ON m.city_id = r.city_id LEFT JOIN traveler tr ON m.traveler = tr.type
"""
