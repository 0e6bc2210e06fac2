"""Nearest-station attachment against a plain-Python nearest search."""

import datetime as dt
import math
import random
import re
from collections import Counter

from starmart.plans import stations
from tests import brute_force as bf
from tests.conftest import source_dirs
from tests.frames import _norm, assert_same, spark_rows

KM = stations.KM_PER_DEGREE


def metric(m_lat, m_lon, s_lat, s_lon):
    return math.sqrt((s_lat - m_lat) ** 2 + ((s_lon - m_lon) * math.cos(math.radians(m_lat))) ** 2)


def nearest(points, candidates):
    out = []
    for mid, lat, lon in points:
        best = min(candidates, key=lambda s: (metric(lat, lon, s[4], s[5]), s[0], s[1], s[2], s[3]))
        out.append((mid, *best[:4], metric(lat, lon, best[4], best[5]) * KM))
    return out


def test_nearest_matches_brute_force_across_grid_sizes(spark):
    rnd = random.Random(4)
    # Made-up points: stations far apart, so some museums need the coarser grids.
    st = [(f"S{i}", "X", f"{i}", "w", rnd.uniform(-60, 60), rnd.uniform(-170, 170)) for i in range(7)]
    pts = [(i, rnd.uniform(-70, 70), rnd.uniform(-179, 179)) for i in range(300)]
    museums = spark.createDataFrame(pts, "museum_id int, m_lat double, m_lon double")
    station_df = spark.createDataFrame(st, "city string, country string, latitude string, longitude string, s_lat double, s_lon double")
    got = stations.nearest_stations(museums, station_df, cell=1.0)
    expected = Counter(tuple(_norm(v, 6) for v in r) for r in nearest(pts, st))
    assert_same(spark_rows(got, ["museum_id", "city", "country", "latitude", "longitude", "distance_km"]), expected, "nearest")


def test_far_museums_meet_few_stations(spark, monkeypatch):
    monkeypatch.setattr(stations, "BUNDLE", 10)
    rnd = random.Random(8)
    # Made-up points: the museums of one city, far from all stations.
    st = [(f"S{i}", "X", f"{i}", "w", rnd.uniform(30, 45), rnd.uniform(-120, -80)) for i in range(600)]
    pts = [(i, rnd.uniform(48, 49), rnd.uniform(2, 3)) for i in range(300)]
    museums = spark.createDataFrame(pts, "museum_id int, m_lat double, m_lon double")
    station_df = spark.createDataFrame(st, "city string, country string, latitude string, longitude string, s_lat double, s_lon double")
    places = stations._bundled(museums.selectExpr("m_lat", "m_lon", "cos(radians(m_lat)) as scale"), "m_lat", "m_lon", 5.0)
    reach = stations._bundles_in_reach(places, stations._bundled(station_df, "s_lat", "s_lon", 5.0))
    assert 30 <= reach.count() < 30 * 60 / 3
    expected = Counter(tuple(_norm(v, 6) for v in r) for r in nearest(pts, st))
    got = stations.nearest_stations(museums, station_df)
    assert_same(spark_rows(got, ["museum_id", "city", "country", "latitude", "longitude", "distance_km"]), expected, "far")
    assert stations.nearest_stations(museums, station_df.where("false")).count() == 0


def parse(text, pos, neg):
    m = re.fullmatch(r"([0-9]+(?:\.[0-9]+)?)([A-Z])", text or "")
    if not m:
        return None
    v = float(m.group(1))
    return v if m.group(2) == pos else -v if m.group(2) == neg else None


def test_museum_weather_by_station_on_tables(spark):
    source_dir = source_dirs()[0]
    oct1 = dt.date(2012, 10, 1)
    expected_star = bf.star(source_dir, "United States", oct1)
    # current readings per station-month, as the weather upsert defines them
    best = {}
    for r in bf.table(source_dir, "weather_readings"):
        if r["dt"] is None:
            continue
        key = (r["City"], r["Country"], r["Latitude"], r["Longitude"], r["dt"])
        t = r["AverageTemperature"]
        u = r["AverageTemperatureUncertainty"]
        rank = (r["loaded_at"], r["src_file"], (t is not None, float("inf") if t is not None and math.isnan(t) else (t or 0)),
                (u is not None, float("inf") if u is not None and math.isnan(u) else (u or 0)))
        if key not in best or rank > best[key][0]:
            best[key] = (rank, t)
    st = {}
    for (c, k, la, lo, d), (_, t) in best.items():
        if k == "United States":
            lat, lon = parse(la, "N", "S"), parse(lo, "E", "W")
            if lat is not None and lon is not None:
                st[(c, k, la, lo)] = (lat, lon)
    reading = {(c, k, la, lo): t for (c, k, la, lo, d), (_, t) in best.items() if d == oct1 and k == "United States"}
    cands = [(*key, lat, lon) for key, (lat, lon) in st.items()]
    coords = {}
    for (name, addr), r in bf.current_listings(source_dir).items():
        coords[(name, addr)] = (r["Latitude"], r["Langtitude"])
    rows = []
    for mid, name, _cat, addr, cid, _rating, _t in expected_star["museum"]:
        lat, lon = coords.get((name, addr), (None, None))
        if lat is None or lon is None or math.isnan(lat) or math.isnan(lon):
            continue
        (m, c, k, la, lo, dist), = nearest([(mid, lat, lon)], cands)
        rows.append((mid, name, cid, c, la, lo, dist, reading.get((c, k, la, lo))))
    got = stations.museum_weather_by_station(spark, source_dir)
    assert_same(spark_rows(got), Counter(tuple(_norm(v, 6) for v in r) for r in rows), "by station")
