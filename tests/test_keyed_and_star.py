"""Keyed-document staging and the star schema against plain-Python versions."""

import datetime as dt
from collections import Counter

import pytest

from starmart.plans import staging, star
from tests import brute_force as bf
from tests.conftest import source_dirs
from tests.frames import _norm, assert_same, spark_rows

RUN_DATE = dt.date(2012, 10, 1)


def counter(rows):
    return Counter(tuple(_norm(v, 6) for v in r) for r in rows)


@pytest.mark.parametrize("source_dir", source_dirs())
def test_staged_documents(spark, source_dir):
    assert_same(spark_rows(staging.stage_categories(spark, source_dir)), counter(bf.staged_categories(source_dir)), "categories")
    assert_same(spark_rows(staging.stage_travelers(spark, source_dir)), counter(bf.staged_travelers(source_dir)), "travelers")
    assert_same(spark_rows(staging.stage_tags(spark, source_dir)), counter(bf.exploded(source_dir, "tag")), "tags")
    assert_same(spark_rows(staging.stage_reviews(spark, source_dir)), counter(bf.exploded(source_dir, "review")), "reviews")
    assert_same(
        spark_rows(staging.museum_all_categories(spark, source_dir)), counter(bf.exploded(source_dir, "category")), "all categories"
    )


@pytest.mark.parametrize("source_dir", source_dirs())
def test_star_tables(spark, source_dir):
    expected = bf.star(source_dir, "United States", RUN_DATE)
    model = star.star_model(spark, source_dir, "United States", RUN_DATE)
    for name in ("city", "category", "weather", "museum", "museum_fact"):
        got = spark_rows(getattr(model, name))
        assert_same(got, counter(expected[name]), name)


@pytest.mark.parametrize("source_dir", source_dirs())
def test_build_star_matches_lazy_model(spark, source_dir):
    built = star.build_star(spark, source_dir)
    expected = bf.star(source_dir, "United States", RUN_DATE)["museum_fact"]
    assert_same(spark_rows(built), counter(expected), "built fact")
