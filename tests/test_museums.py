"""Museum identities, neighbours and feedback against plain rebuilds."""

import math
import random
import unicodedata
from collections import defaultdict

import numpy as np
import pytest

from starmart.plans import museums, staging
from starmart.sources.raw import read_listing_lines
from tests.conftest import source_dirs


def plain_groups(rows):
    """src_file, mid -> all lines of the same museum, by merging sets."""
    norm = lambda t: unicodedata.normalize("NFC", t.strip()).lower() if t and t.strip() else None
    parent, first = {}, {}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for r in rows:
        line = (r.src_file, r.mid)
        parent.setdefault(line, line)
        address, spot = norm(r.Address), (r.Latitude, r.Langtitude)
        shared = [("a", None if address == "unknown" else address), ("p", norm(r.PhoneNum))]
        shared.append(("g", None if any(v is None or v != v for v in spot) else spot))
        for key in shared:
            if norm(r.MuseumName) and key[1] is not None:
                a, b = root(first.setdefault((norm(r.MuseumName), key), line)), root(line)
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(set)
    for line in parent:
        groups[root(line)].add(line)
    return {(*line, *min(g), len(g)) for g in groups.values() for line in g}


@pytest.mark.parametrize("source_dir", source_dirs())
def test_identities(spark, source_dir):
    found = [tuple(r) for r in museums.resolve_museum_entities(spark, source_dir).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_groups(read_listing_lines(spark, source_dir).collect())


def test_long_chains_and_a_hot_name(spark):
    # Invented lines: a chain in which each shares only one value with the next, and one name everywhere.
    schema = "src_file string, mid string, MuseumName string, Address string, PhoneNum string, Latitude double, Langtitude double"
    chain = [("f", str(i), " Old Mill" if i % 2 else "old mill", f"{i // 2} Elm", f"{(i + 1) // 2}", None, math.nan) for i in range(60)]
    hot = [("g", str(i), "City Museum", "unknown", "", float(i % 7), 1.0) for i in range(3000)]
    lines = spark.createDataFrame([*chain, *hot, ("h", "1", None, "0 Elm", "0", 1.0, 1.0)], schema)
    assert {tuple(r) for r in museums.museum_lines(lines).collect()} == plain_groups(lines.collect())


def plain_neighbours(rows, k):
    lat, lon = np.radians([r[3] for r in rows]), np.radians([r[4] for r in rows])
    out = {}
    for i, r in enumerate(rows):
        chord = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat) * np.cos(lat[i]) * np.sin((lon - lon[i]) / 2) ** 2
        km = 2 * 6371 * np.arcsin(np.sqrt(np.minimum(chord, 1)))
        near = sorted((round(d, 6), rows[j][0], rows[j][1]) for j, d in enumerate(km.tolist()) if j != i)
        out[r[:2]] = near[: k + 1]
    return out


def test_neighbours_on_the_whole_sphere(spark):
    rng = random.Random(2)
    spots = [(rng.gauss(40, 0.02), rng.gauss(-74, 0.02)) for _ in range(300)]
    spots += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)]
    spots += [(rng.uniform(-1, 1), rng.choice([-1, 1]) * rng.uniform(179.5, 180)) for _ in range(40)]
    spots += [(10.0, 10.0)] * 30 + [(90.0, 0.0), (90.0, 77.0), (-90.0, 5.0), (89.99, -100.0), (0.0, 180.0), (0.0, -180.0), (-0.0, 0.0), (0.0, -0.0)]
    rows = [(f"f{i % 3}", str(i), f"m{i}", *spot) for i, spot in enumerate(spots)]
    table = spark.createDataFrame(rows, "first_file string, first_mid string, name string, lat double, lon double")
    found = defaultdict(list)
    for r in sorted(museums.nearest_neighbours(table, 5).collect(), key=lambda r: r["rank"]):
        found[r.first_file, r.first_mid].append((round(r.distance_km, 6), r.near_file, r.near_mid))
    expected = plain_neighbours(rows, 5)
    assert found.keys() == expected.keys()
    for museum, near in expected.items():
        km = [n[0] for n in near]
        assert [n[0] for n in found[museum]] == pytest.approx(km[:5], abs=1e-4)
        for i, neighbour in enumerate(found[museum]):
            # Rounding decides between nearly equal distances, names between places that are the same.
            if km[i] == 0 or sum(abs(d - km[i]) < 1e-4 for d in km) == 1:
                assert neighbour[1:] == near[i][1:]
    few = table.limit(3)
    assert museums.nearest_neighbours(few, 5).count() == 6
    assert museums.nearest_neighbours(table.where("false"), 5).count() == 0


def test_search_narrows_where_the_map_is_full(spark, monkeypatch):
    # Made-up museums spread evenly, too many for one grid to suit: nearly all are settled in small blocks.
    rng = random.Random(6)
    spots = [(rng.uniform(-60, 60), rng.uniform(-180, 180)) for _ in range(2000)]
    spots += [(rng.uniform(50, 50.1), rng.uniform(8, 8.1)) for _ in range(2000)]
    rows = [("f", str(i), "m", *spot) for i, spot in enumerate(spots)]
    left = []
    on_level = museums._nearest_on_level
    monkeypatch.setattr(museums, "_nearest_on_level", lambda places, **kw: left.append(places.count()) or on_level(places, **kw))
    table = spark.createDataFrame(rows, "first_file string, first_mid string, name string, lat double, lon double")
    found = defaultdict(list)
    for r in museums.nearest_neighbours(table, 5).collect():
        found[r.first_file, r.first_mid].append((r["rank"], r.distance_km))
    for museum, near in plain_neighbours(rows, 5).items():
        assert [km for _, km in sorted(found[museum])] == pytest.approx([n[0] for n in near[:5]], abs=1e-4)
    assert max(left, default=0) < len(rows) / 10


@pytest.mark.parametrize("source_dir", source_dirs()[:1])
def test_feedback(spark, source_dir):
    category = {r.museum: r.category for r in staging.staged_categories(spark, source_dir).collect()}
    peers = defaultdict(dict)
    for r in staging.staged_ratings(spark, source_dir).collect():
        counts = list(r)[1:]
        if None not in counts and min(counts) >= 0 and sum(counts) and category.get(r.museum) is not None:
            peers[category[r.museum]][r.museum] = (sum(counts), sum(counts[:2]) / sum(counts), sum(counts[3:]) / sum(counts))
    found = museums.museum_feedback_report(spark, source_dir).collect()
    assert len(found) == sum(map(len, peers.values()))
    for r in found:
        others = [s for m, (_, s, _) in peers[r.category].items() if m != r.museum]
        assert (r.votes, r.satisfied, r.dissatisfied) == peers[r.category][r.museum]
        assert r.peers == len(others)
        assert r.peer_satisfied == (pytest.approx(sum(others) / len(others)) if others else None)
        assert r.standing == (pytest.approx(sum(s < r.satisfied for s in others) / len(others)) if others else None)
