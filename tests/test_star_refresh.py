"""After every delivery the living tables equal a full build, with the ids they had."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starmart.plans import star, staging, star_refresh
from starmart.plans.staging import DEFAULT_COUNTRY, DEFAULT_DATE
from starmart.sources import keyed_docs
from tests.conftest import data_root
from tests.frames import assert_same, spark_rows

# What tells rows apart without their ids.
NATURAL = {
    "city": ["city_name", "country"], "category": ["category"], "traveler": ["type_id", "type"],
    "weather": ["weather_date", "weather"],
    "museum": ["museum_name", "full_address", "rating", "traveler"],
    "museum_fact": ["rating", "weather", "traveler_type_id", "date"],
}


def full_build(delivered):
    latest = [keyed_docs.latest_entries(d) for d in (delivered.categories, delivered.travelers)]
    staged = star.StagedSources(
        staging.clean_museums(delivered.museums), staging.clean_weather(delivered.weather, DEFAULT_COUNTRY, DEFAULT_DATE),
        staging.clean_categories(latest[0]), staging.clean_travelers(latest[1]),
    ).materialized()
    return star.StarModel(staged, DEFAULT_COUNTRY, DEFAULT_DATE, delivered.museums.sparkSession)


def named(model):
    rows = model.museum_fact.join(model.museum.select("museum_id", "museum_name", "full_address"), "museum_id")
    rows = rows.join(model.category, "category_id").join(model.city.select("city_id", "city_name"), "city_id")
    rows = rows.join(model.traveler.withColumnRenamed("type", "traveler"), rows.traveler_type_id == F.col("type_id"), "left")
    return rows.select("museum_name", "full_address", "category", "city_name", "rating", "weather", "traveler", "date")


def test_deliveries_add_up_to_a_full_build(spark, tmp_path):
    source = os.path.join(data_root(), "sf0.001")
    raw = {t: spark.read.parquet(f"{source}/{t}.parquet") for t in ("museum_listings", "weather_readings", "category_docs", "traveler_docs")}

    def landed(after, until):
        return star_refresh.Delivery(*[t.where((F.col("loaded_at") >= F.lit(after)) & (F.col("loaded_at") < F.lit(until))) for t in raw.values()])

    def stop():
        raise KeyboardInterrupt

    living = star_refresh.LivingStar(spark, str(tmp_path / "living"))
    first, before = dt.datetime(2000, 1, 1), {}
    cuts = [first, dt.datetime(2013, 7, 1), dt.datetime(2030, 1, 1)]
    for after, until in zip(cuts, cuts[1:], strict=False):
        with pytest.raises(KeyboardInterrupt):
            living.refresh(str(until), landed(after, until), before_commit=stop)
        assert living.refresh(str(until), landed(after, until))
        assert not living.refresh(str(until), landed(after, until))
        model = full_build(landed(first, until))
        assert_same(spark_rows(living.named_facts()), spark_rows(named(model)), "facts")
        for table, columns in NATURAL.items():
            assert_same(spark_rows(living.table(table), columns), spark_rows(getattr(model, table), columns), table)
        for table, staged in (("museum", "museums"), ("weather", "weather"), ("category", "categories"), ("traveler", "travelers")):
            assert_same(spark_rows(living.table(f"staging_{table}")), spark_rows(getattr(model.staged, staged)), table)
        for table, key in (("city", "city_id"), ("category", "category_id"), ("museum", "museum_id"), ("museum_fact", "fact_id")):
            now = {tuple(str(v) for k, v in r.asDict().items() if k != key): r[key] for r in living.table(table).collect()}
            assert len(set(now.values())) == len(now)
            assert all(now.get(k, i) == i for k, i in before.get(table, {}).items())
            before[table] = now
    with pytest.raises(ValueError, match="another country"):
        star_refresh.LivingStar(spark, str(tmp_path / "living"), "Elsewhere").table("city")
