"""Regular refresh of the star schema from new deliveries, with ids that last.

A full build reads every raw row.  This refresh keeps what a build needs to know of
earlier deliveries instead: the distinct staged museums and readings, and the newest
entry of each name in the documents.  New rows are merged into those, and the
dimensions and the fact are derived again.  Rows that were there before keep their
ids; new ones get ids above any given out so far.

Every delivery writes all its tables to new folders and then adds one record that
names them.  Readers therefore see all tables of one delivery or all of the one
before, a stopped refresh leaves no trace, and a delivery is taken in only once.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.plans import staging, star
from starmart.plans.staging import DEFAULT_COUNTRY, DEFAULT_DATE, as_date
from starmart.schemas import table_schema
from starmart.session import default_partitions, scratch_dir
from starmart.sources import keyed_docs
from starmart.sources.commit_log import CommitLog
from starmart.sources.raw import read_keyed_docs, read_listing_lines, read_weather_lines

#: The newest document entry of each name, kept between deliveries.
ENTRIES = "name string, items array<string>, src_file string, pos int"
_KEPT = {"category_entries": ENTRIES, "traveler_entries": ENTRIES}


@dataclass
class Delivery:
    """Newly delivered rows of the four raw tables."""

    museums: DataFrame
    weather: DataFrame
    categories: DataFrame
    travelers: DataFrame


def lasting_ids(rows: DataFrame, before: DataFrame, id_col: str, highest: int) -> DataFrame:
    """``rows`` with ids: those found in ``before`` keep theirs, new ones get unused ids above ``highest``.

    Rows are the same when all their columns are, nulls and NaN included; ``rows`` has no
    repeats.  New rows are numbered within as many buckets as the session has shuffle
    partitions, each bucket taking every so many-th id, so ids may have gaps but no task
    has to see all rows.
    """
    names, buckets = rows.columns, default_partitions(rows.sparkSession)
    old = before.select(F.col(id_col).alias("_id"), *[F.col(c).alias(f"_{c}") for c in names])
    known = rows.join(old, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in names], "left")
    bucket = F.pmod(F.xxhash64(*names), F.lit(buckets))
    numbered = known.select("_id", *names, bucket.alias("_bucket"), F.col("_id").isNull().alias("_new"))
    place = F.row_number().over(Window.partitionBy("_bucket", "_new").orderBy(*[F.col(c).asc_nulls_last() for c in names]))
    fresh = highest + (place - 1) * buckets + F.col("_bucket") + 1
    return numbered.select(F.coalesce("_id", fresh).cast("int").alias(id_col), *names)


def _side_by_side(*jobs: Callable[[], DataFrame]) -> list[DataFrame]:
    """Run jobs that don't need each other's tables at the same time."""
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        return [f.result() for f in [pool.submit(job) for job in jobs]]


class LivingStar:
    """The ten staging and star tables under ``root``, brought up to date delivery by delivery.

    One root holds one country and run date; another pair needs a root of its own.
    """

    def __init__(
        self, spark: SparkSession, root: str, country: str = DEFAULT_COUNTRY, run_date: dt.date | str = DEFAULT_DATE
    ):
        self.spark, self.root, self.country, self.run_date = spark, root.rstrip("/"), country, as_date(run_date)
        self.log = CommitLog(spark, f"{self.root}/deliveries")
        self.parameters = [country, self.run_date.isoformat()]

    def _latest(self) -> dict:
        records = self.log.records()
        if any(value["parameters"] != self.parameters for _, value in records):
            raise ValueError(f"{self.root} holds another country or run date: {records[0][1]['parameters']}")
        return records[-1][1] if records else {"folder": None, "highest": {}}

    def _read(self, state: dict, name: str) -> DataFrame:
        schema = _KEPT.get(name) or table_schema(name)
        if state["folder"] is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{state['folder']}/{name}")

    def table(self, name: str) -> DataFrame:
        """One of the ten tables as of the last finished delivery."""
        return self._read(self._latest(), name)

    def refresh(self, delivery_name: str, new: Delivery, before_commit: Callable[[], None] = lambda: None) -> bool:
        """Take in one delivery; False, and nothing changes, if it was taken in before.

        ``before_commit`` runs when all tables are written but not yet visible.
        """
        state = self._latest()
        if delivery_name in {name for name, _ in self.log.records()}:
            return False
        folder, highest = f"{self.root}/tables/{uuid.uuid4().hex}", dict(state["highest"])

        def stored(name: str, rows: DataFrame) -> DataFrame:
            (rows if name in _KEPT else star.guard_required(rows, name)).write.parquet(f"{folder}/{name}")
            return self._read({"folder": folder}, name)

        def keyed(name: str, id_col: str, rows: DataFrame) -> DataFrame:
            table = stored(name, lasting_ids(rows, self._read(state, name), id_col, highest.get(name, 0)))
            highest[name] = max(highest.get(name, 0), table.agg(F.max(id_col)).first()[0] or 0)
            return table

        def merged(name: str, rows: DataFrame) -> DataFrame:
            return stored(name, self._read(state, name).unionByName(rows).distinct())

        def entries(name: str, docs: DataFrame) -> DataFrame:
            fresh = keyed_docs.entries(docs).select("name", "items", "src_file", "pos")
            return stored(name, keyed_docs.latest_of(self._read(state, name).unionByName(fresh)))

        museums, weather, categories, travelers, traveler = _side_by_side(
            lambda: merged("staging_museum", staging.clean_museums(new.museums)),
            lambda: merged("staging_weather", staging.clean_weather(new.weather, self.country, self.run_date)),
            lambda: stored("staging_category", staging.clean_categories(entries("category_entries", new.categories))),
            lambda: stored("staging_traveler", staging.clean_travelers(entries("traveler_entries", new.travelers))),
            lambda: stored("traveler", star.build_traveler_dim(self.spark)),
        )
        cities = museums.select(F.col("city").alias("city_name"), F.lit(self.country).alias("country")).distinct()
        named = categories.where("category is not null").select("category").distinct()
        city, category = _side_by_side(
            lambda: keyed("city", "city_id", cities), lambda: keyed("category", "category_id", named)
        )
        readings, museum = _side_by_side(
            lambda: stored("weather", star.build_weather_dim(weather, city, self.run_date)),
            lambda: keyed("museum", "museum_id", star.museum_rows(museums, categories, travelers, category, city)),
        )
        keyed("museum_fact", "fact_id", star.fact_rows(museum, readings, traveler, self.run_date))

        before_commit()
        self.log.add(delivery_name, {"folder": folder, "highest": highest, "parameters": self.parameters})
        return True

    def named_facts(self) -> DataFrame:
        """Fact rows with their ids replaced by what they stand for."""
        state = self._latest()
        fact, museum, city, category, traveler = (
            self._read(state, name) for name in ("museum_fact", "museum", "city", "category", "traveler")
        )
        named = fact.join(museum.select("museum_id", "museum_name", "full_address"), "museum_id")
        named = named.join(category, "category_id").join(city.select("city_id", "city_name"), "city_id")
        named = named.join(traveler, named["traveler_type_id"] == traveler["type_id"], "left")
        return named.select(
            "museum_name", "full_address", "category", "city_name", "rating", "weather", F.col("type").alias("traveler"), "date"
        )


def monthly_delivery(store_tables: Callable[[str], DataFrame], month: dt.date) -> Delivery:
    """The rows that landed in one calendar month (UTC) of each raw table."""
    start = dt.datetime(month.year, month.month, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1, tzinfo=dt.timezone.utc)

    def landed(name: str) -> DataFrame:
        return store_tables(name).where((F.col("loaded_at") >= F.lit(start)) & (F.col("loaded_at") < F.lit(end)))

    return Delivery(landed("museum_listings"), landed("weather_readings"), landed("category_docs"), landed("traveler_docs"))


def incremental_star_refresh(
    spark: SparkSession,
    source_dir: str,
    country: str = DEFAULT_COUNTRY,
    run_date: dt.date | str = DEFAULT_DATE,
    root: str | None = None,
) -> DataFrame:
    """Take in the source's deliveries, one per calendar month of landing, oldest first.

    Months that ``root`` took in before are passed over.  Returns the fact with names for ids.
    """
    living = LivingStar(spark, root or scratch_dir(spark, "living-star"), country, run_date)
    tables = {
        "museum_listings": read_listing_lines(spark, source_dir),
        "weather_readings": read_weather_lines(spark, source_dir),
        "category_docs": read_keyed_docs(spark, source_dir, "category"),
        "traveler_docs": read_keyed_docs(spark, source_dir, "traveler"),
    }
    month = F.date_trunc("month", F.to_utc_timestamp("loaded_at", F.current_timezone())).cast("date").alias("month")
    months = sorted({r.month for t in tables.values() for r in t.select(month).distinct().collect()})
    done = {name for name, _ in living.log.records()}
    for landed in months:
        if landed.isoformat() not in done:
            living.refresh(landed.isoformat(), monthly_delivery(tables.__getitem__, landed))
    return living.named_facts()
