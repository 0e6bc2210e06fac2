"""Results stay whole and exact when one name holds a third of the rows."""

import datetime as dt
import random

import pytest

from starmart.plans import listings, star
from tests import brute_force as bf
from tests import fixture_tables as ft
from tests.frames import _norm, assert_same, spark_rows

OCT = dt.date(2012, 10, 1)


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    # Made-up listings: a third of all lines share one generic museum name.
    folder = str(tmp_path_factory.mktemp("hot"))
    rnd = random.Random(11)
    cities = [f"Town{i}" for i in range(12)]
    lines = []
    for i in range(1500):
        name = "Heritage Museum" if i % 3 == 0 else f"Museum {i % 400}"
        city = rnd.choice(cities[:2]) if i % 2 else rnd.choice(cities)
        scrape = i % 4
        lines.append(
            ft.listing(
                i, name, rnd.choice([3.0, 3.5, 4.0, 4.5, 5.0]), f"{i % 97} Main St, {city}, ST 0{i % 9}",
                src=f"museums/2013-0{scrape + 1}-01/listing-{i % 5}.csv",
                at=dt.datetime(2013, scrape + 1, 1, tzinfo=dt.timezone.utc), ReviewCount=f"{rnd.randint(1, 5000):,}",
            )
        )
    ft.write_table(folder, "museum_listings", ft.LISTING_COLUMNS, lines)
    readings = [ft.reading(OCT, rnd.uniform(-5, 30), c, "United States", lat=f"{j}.00N") for c in cities for j in range(2)]
    ft.write_table(folder, "weather_readings", ft.WEATHER_COLUMNS, readings)
    cat_docs, trav_docs = [], []
    for f in range(40):
        body_c = {"Heritage Museum": [rnd.choice(["History Museums", "Art Museums"])]}
        body_t = {"Heritage Museum": [str(rnd.randint(0, 9)) for _ in range(5)]}
        for j in range(f * 10, f * 10 + 10):
            body_c[f"Museum {j}"] = [rnd.choice(["History Museums", "Science Museums", "Art Museums"])]
            body_t[f"Museum {j}"] = [str(rnd.randint(0, 9)) for _ in range(5)]
        cat_docs.append(ft.doc(f"category/2013-01-01/category-{f:03d}.json", body_c))
        trav_docs.append(ft.doc(f"traveler/2013-01-01/traveler-{f:03d}.json", body_t))
    ft.write_table(folder, "category_docs", ft.DOC_COLUMNS, cat_docs)
    ft.write_table(folder, "traveler_docs", ft.DOC_COLUMNS, trav_docs)
    ft.empty_docs(folder, "rating", "tag", "quote", "review")
    return folder


def counter(rows):
    from collections import Counter

    return Counter(tuple(_norm(v, 6) for v in r) for r in rows)


def test_star_with_a_hot_name(spark, hot_dir):
    expected = bf.star(hot_dir, "United States", OCT)
    model = star.star_model(spark, hot_dir, "United States", OCT)
    for name in ("city", "museum", "museum_fact"):
        assert_same(spark_rows(getattr(model, name)), counter(expected[name]), name)


def test_current_listings_with_a_hot_name(spark, hot_dir):
    current = bf.current_listings(hot_dir)
    got = {(r.museum_name, r.address): r.rating for r in listings.latest_listing_upsert(spark, hot_dir).collect()}
    assert got == {k: r["Rating"] for k, r in current.items()}
