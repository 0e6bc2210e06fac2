"""Temperature forecasts: never worse than the calendar month's mean, and blind to later readings."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from starmart.plans import forecast
from starmart.plans.weather import valid_readings
from tests.conftest import data_root, source_dirs

SCHEMA = "city string, country string, latitude string, longitude string, dt date, temperature double"


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_error_on_the_last_known_year(spark, scale):
    source_dir, first = f"{data_root()}/{scale}", dt.date(2012, 10, 1)
    past, actual = defaultdict(list), {}
    for r in valid_readings(spark, source_dir).collect():
        if r.dt < first:
            past[tuple(r[:4]), r.dt.month].append(r.temperature)
        elif r.dt < dt.date(2013, 10, 1):
            actual[(*r[:4], r.dt)] = r.temperature
    found = {tuple(r[:5]): r.forecast for r in forecast.forecast_station_temperature(spark, source_dir, first).collect()}
    tested = [k for k in actual if k in found and past[k[:4], k[4].month]]
    plain = np.mean([abs(np.mean(past[k[:4], k[4].month]) - actual[k]) for k in tested])
    assert len(tested) > 100 and np.mean([abs(found[k] - actual[k]) for k in tested]) <= plain + 1e-9


@pytest.mark.parametrize("source_dir", source_dirs())
def test_twelve_finite_months_for_each_known_station(spark, source_dir):
    first, counts = dt.date(2013, 10, 1), defaultdict(int)
    for r in valid_readings(spark, source_dir).collect():
        counts[tuple(r[:4])] += r.dt < first
    rows = forecast.forecast_station_temperature(spark, source_dir).collect()
    months = {dt.date(2013 + (m > 12), (m - 1) % 12 + 1, 1) for m in range(10, 22)}
    assert {tuple(r[:5]) for r in rows} == {(*s, m) for s, n in counts.items() if n >= 24 for m in months}
    assert len(rows) == len({tuple(r[:5]) for r in rows}) and all(math.isfinite(r.forecast) for r in rows)


def test_a_warming_station_and_later_readings(spark, tmp_path):
    # Invented readings: one station warms by a degree every ten years, one reports in January only.
    month = lambda i: dt.date(1960 + i // 12, i % 12 + 1, 1)
    warming = [("A", "X", "1N", None, month(i), 10 + i / 120 + 5 * math.sin(i % 12)) for i in range(600)]
    january = [("B", "X", "2N", "2E", dt.date(1960 + i, 1, 1), 3.0) for i in range(30)]
    later = [("A", "X", "1N", None, month(600 + i), 99.0) for i in range(24)]
    run = lambda rows, name: {
        tuple(r[:5]): pytest.approx(r.forecast)
        for r in forecast.forecast_readings(spark.createDataFrame(rows, SCHEMA), "2010-01-01", f"{tmp_path}/{name}").collect()
    }
    with_later = run(warming + january + later, "b")
    assert {k: v.expected for k, v in run(warming + january, "a").items()} == with_later
    rows = forecast.forecast_readings(spark.createDataFrame(warming + january, SCHEMA), "2010-01-01").collect()
    assert {r.forecast for r in rows if r.city == "B"} == {3.0}
    truth = {month(i): 10 + i / 120 + 5 * math.sin(i % 12) for i in range(600, 612)}
    assert max(abs(r.forecast - truth[r.dt]) for r in rows if r.city == "A") < 1
    errors = spark.read.parquet(f"{tmp_path}/a").where("years_back = 1").orderBy("drift_share").collect()
    assert [r.drift_share for r in errors] == list(forecast.DRIFT_SHARES) and errors[-1].mean_absolute_error < errors[0].mean_absolute_error
