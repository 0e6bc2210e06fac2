"""The star schema on a hand-checked example, and its edge cases."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from starmart.__main__ import main
from starmart.plans import staging, star
from tests import fixture_tables as ft
from tests.frames import spark_rows

OCT = dt.date(2012, 10, 1)


@pytest.fixture(scope="module")
def fixture_dir(tmp_path_factory):
    return ft.hand_fixture(str(tmp_path_factory.mktemp("hand")))


def rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_staging_counts(spark, fixture_dir):
    assert staging.stage_museums(spark, fixture_dir).count() == 5
    assert staging.stage_weather(spark, fixture_dir).count() == 6
    assert staging.stage_categories(spark, fixture_dir).count() == 5
    assert staging.stage_travelers(spark, fixture_dir).count() == 20


def test_dimensions(spark, fixture_dir):
    model = star.star_model(spark, fixture_dir, "United States", OCT)
    assert rows(model.city, ["city_id"]) == [
        (1, "Austin", "United States"), (2, "Boise", "United States"),
        (3, "Denver", "United States"), (4, "Portland", "United States"),
    ]
    assert rows(model.category, ["category_id"]) == [(1, "Art"), (2, "History"), (3, "Military"), (4, "Science")]
    assert rows(model.traveler, ["type_id"]) == [
        (1, "families"), (2, "couples"), (3, "solo"), (4, "business"), (5, "friends")
    ]
    weather = sorted((r.city_id, r.weather) for r in model.weather.collect())
    assert weather == [(1, 20.25), (3, None), (4, 9.0), (4, 11.5)]
    assert model.museum.count() == 9


def test_fact_rows(spark, fixture_dir):
    fact = star.museum_fact(spark, fixture_dir)
    got = rows(fact, ["fact_id"])
    expected = [
        (1, 1, 1, 4, 4.5, 9.0, 1, OCT), (2, 1, 1, 4, 4.5, 11.5, 1, OCT),
        (3, 2, 2, 1, 3.5, 20.25, None, OCT), (4, 3, 2, 1, 4.0, 20.25, 2, OCT),
        (5, 4, 2, 1, 4.0, 20.25, 1, OCT), (6, 5, 4, 2, 5.0, None, 4, OCT),
        (7, 6, 4, 2, 5.0, None, 2, OCT), (8, 7, 4, 2, 5.0, None, 1, OCT),
        (9, 8, 4, 2, 5.0, None, 5, OCT), (10, 9, 4, 2, 5.0, None, 3, OCT),
    ]
    assert got == expected
    audit = sorted(r.fact_id for r in star.null_audit(fact).collect())
    assert audit == [3, 6, 7, 8, 9, 10]


def test_run_date_without_readings_still_gives_facts(spark, fixture_dir):
    fact = star.museum_fact(spark, fixture_dir, run_date=dt.date(2012, 10, 15))
    assert fact.count() == 9
    assert fact.where(F.col("weather").isNotNull()).count() == 0
    assert {r.date for r in fact.collect()} == {dt.date(2012, 10, 15)}


def test_country_is_only_a_label(spark, fixture_dir):
    model = star.star_model(spark, fixture_dir, "Cote d'Ivoire", OCT)
    assert {r.country for r in model.city.collect()} == {"Cote d'Ivoire"}
    assert model.weather.count() == 0


def test_build_is_repeatable_and_rerun_replaces(spark, fixture_dir, tmp_path):
    first = rows(star.build_star(spark, fixture_dir), ["fact_id"])
    second = rows(star.build_star(spark, fixture_dir), ["fact_id"])
    assert first == second
    root = str(tmp_path / "wh")
    star.run_star(spark, fixture_dir, root, run_date=OCT)
    run = star.run_star(spark, fixture_dir, root, run_date=dt.date(2012, 11, 1))
    wh = star.StarWarehouse(spark, root)
    assert {r.date for r in wh.table("museum_fact").collect()} == {dt.date(2012, 11, 1)}
    assert wh.table("weather").where(F.col("weather_date") == OCT).count() == 0
    assert run.table("museum_fact").agg(F.min("fact_id")).first()[0] == 1


def test_resume_skips_completed_stages(spark, fixture_dir, tmp_path):
    root = str(tmp_path / "wh")
    first = star.run_star(spark, fixture_dir, root, stop_after="dimensions")
    assert first.stages_run == ["staging", "dimensions"]
    resumed = star.run_star(spark, fixture_dir, root)
    assert resumed.stages_run == ["lookups", "fact"]
    for t in ("staging_museum", "city"):
        assert resumed.locations[t] == first.locations[t]
    assert rows(resumed.museum_fact, ["fact_id"]) == rows(star.museum_fact(spark, fixture_dir), ["fact_id"])
    other = star.run_star(spark, fixture_dir, root, country="Elsewhere")
    assert other.stages_run == ["staging", "dimensions", "lookups", "fact"]
    # a finished run is not resumed: the same parameters refresh again
    again = star.run_star(spark, fixture_dir, root)
    assert again.stages_run == ["staging", "dimensions", "lookups", "fact"]
    assert again.locations["staging_museum"] != resumed.locations["staging_museum"]


def test_scratch_builds_keep_their_own_catalog(spark, fixture_dir, tmp_path):
    a = star.run_star(spark, fixture_dir, str(tmp_path / "a"))
    b = star.run_star(spark, fixture_dir, str(tmp_path / "b"), run_date=dt.date(2012, 11, 1))
    assert a.warehouse.database != b.warehouse.database
    assert {r.date for r in a.warehouse.table("museum_fact").collect()} == {OCT}


def test_readers_keep_the_last_finished_run(spark, fixture_dir, tmp_path):
    root, november = str(tmp_path / "wh"), dt.date(2012, 11, 1)
    wh = star.StarWarehouse(spark, root)
    star.run_star(spark, fixture_dir, root, stop_after="fact")
    assert wh.table("museum_fact").count() == wh.table("city").count() == 0
    run = star.run_star(spark, fixture_dir, root, run_date=november)
    for stage in ("staging", "fact"):
        star.run_star(spark, fixture_dir, root, stop_after=stage)
        for name in ("staging_museum", "city", "weather", "museum", "museum_fact"):
            shown = spark_rows(run.table(name))
            assert spark_rows(wh.table(name)) == spark_rows(spark.table(f"`{wh.database}`.`{name}`")) == shown
    assert {r.date for r in wh.table("museum_fact").collect()} == {november}


@pytest.mark.parametrize("broken", ["_record", "sync_catalog", "write_stage"])
def test_stop_at_any_write_or_publish(spark, fixture_dir, tmp_path, monkeypatch, broken):
    """Each call of a step fails once, before or after its work; every restart goes on from there."""
    root, calls = str(tmp_path / "wh"), []
    whole = getattr(star.StarWarehouse, broken)

    def fails_once(self, *args, **kwargs):
        step = args[2] if len(args) > 2 else broken
        if (step, "before") not in calls:
            calls.append((step, "before"))
            raise InterruptedError
        done = whole(self, *args, **kwargs)
        if (step, "after") not in calls:
            calls.append((step, "after"))
            raise InterruptedError
        return done

    monkeypatch.setattr(star.StarWarehouse, broken, fails_once)
    ran = []
    for _ in range(12):
        try:
            run = star.run_star(spark, fixture_dir, root, report=False)
            ran.append(run.stages_run)
            break
        except InterruptedError:
            continue
    monkeypatch.undo()
    wh = star.StarWarehouse(spark, root)
    wh.sync_catalog()
    assert rows(wh.table("museum_fact"), ["fact_id"]) == rows(star.museum_fact(spark, fixture_dir), ["fact_id"])
    assert wh.spark.read.json(wh.log_path).groupBy("run_id", "stage").count().where("count > 1").count() == 0


def test_required_column_guard(spark, tmp_path):
    bad = spark.createDataFrame([(1, None, "US")], "city_id int, city_name string, country string")
    with pytest.raises(Exception, match="city_name"):
        star.guard_required(bad, "city").collect()


def test_build_reports_counts_and_nulls(spark, fixture_dir, tmp_path):
    run = star.run_star(spark, fixture_dir, str(tmp_path / "wh"))
    assert run.reports["row_counts_after_staging"] == {
        "staging_category": 5, "staging_traveler": 20, "staging_weather": 6, "staging_museum": 5,
    }
    assert run.reports["row_counts_after_fact"] == {
        "city": 4, "category": 4, "traveler": 5, "weather": 4, "museum": 9, "museum_fact": 10,
    }
    assert run.reports["fact_rows_with_null"] == 6


def test_sample_rows_are_real_rows(spark, fixture_dir, tmp_path):
    run = star.run_star(spark, fixture_dir, str(tmp_path / "wh"), report=False)
    tables = {t: run.table(t) for t in star.STAR_TABLES}
    samples = star.sample_rows(tables, n=3).collect()
    by_table = {}
    for r in samples:
        by_table.setdefault(r.table_name, []).append(json.loads(r.row_json))
    for name, df in tables.items():
        actual = [{k: (v.isoformat() if hasattr(v, "isoformat") else v) for k, v in row.asDict().items()} for row in df.collect()]
        got = by_table.get(name, [])
        assert len(got) == min(3, len(actual))
        for obj in got:
            assert set(obj) == set(df.columns)
            assert obj in actual


def test_command_line_build(spark, fixture_dir, tmp_path, capsys):
    main(["build-star", "--source", fixture_dir, "--warehouse", str(tmp_path / "wh"), "--database", "cli_test"])
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out["stages_run"] == ["staging", "dimensions", "lookups", "fact"]
    assert out["reports"]["row_counts_after_fact"]["museum_fact"] == 10
    assert spark.table("cli_test.museum_fact").count() == 10
