"""Tag, review, category and star reports against plain-Python versions,
and the stated error bounds of the approximate reports."""

import datetime as dt
import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starmart.plans import listings, quality, staging, star, text, weather
from tests import brute_force as bf
from tests.conftest import source_dirs
from tests.frames import _norm, assert_same, spark_rows


def counter(rows):
    return Counter(tuple(_norm(v, 6) for v in r) for r in rows)


@pytest.mark.parametrize("source_dir", source_dirs())
def test_tag_reports(spark, source_dir):
    assert_same(spark_rows(text.tag_frequency(spark, source_dir)), counter(bf.tag_frequency(source_dir)), "tag frequency")
    assert_same(spark_rows(text.tag_pair_support(spark, source_dir)), counter(bf.tag_pairs(source_dir)), "tag pairs")


def test_frequent_sets_and_rules(spark):
    source_dir = source_dirs()[0]
    baskets = [frozenset(b) for b in bf.tag_baskets(source_dir).values()]
    n = len(baskets)
    min_support = 0.05
    got = {tuple(r["items"]): r.support_count for r in text.frequent_tag_sets(spark, source_dir, min_support).collect()}
    singles = Counter(t for b in baskets for t in b)
    # every frequent set's count is exact, and every subset of it is present
    for items, count in got.items():
        assert list(items) == sorted(items)
        assert count == sum(1 for b in baskets if set(items) <= b)
        assert count >= min_support * n
        for k in range(1, len(items)):
            for sub in combinations(items, k):
                assert tuple(sub) in got
    frequent_singles = {t for t, c in singles.items() if c >= min_support * n}
    assert {i[0] for i in got if len(i) == 1} == frequent_singles
    pairs = Counter(p for b in baskets for p in combinations(sorted(b), 2))
    assert {i for i in got if len(i) == 2} == {p for p, c in pairs.items() if c >= min_support * n}
    rules = text.tag_association_rules(spark, source_dir, min_support, 0.5).collect()
    for r in rules:
        x = tuple(r.antecedent)
        xy = tuple(sorted(x + (r.consequent,)))
        assert math.isclose(r.confidence, got[xy] / got[x])
        assert r.confidence >= 0.5
        assert math.isclose(r.support, got[xy] / n)
        assert math.isclose(r.lift, r.confidence / (got[(r.consequent,)] / n))


@pytest.mark.parametrize("source_dir", source_dirs())
def test_review_reports(spark, source_dir):
    assert_same(spark_rows(text.review_term_counts(spark, source_dir)), counter(bf.review_term_counts(source_dir)), "terms")
    assert_same(spark_rows(text.review_length_stats(spark, source_dir)), counter(bf.review_length_stats(source_dir)), "lengths")
    exact = {t: occ for t, occ, _, _ in bf.review_term_counts(source_dir)}
    top = text.approx_top_review_terms(spark, source_dir, k=20).collect()
    total = sum(exact.values())
    assert len(top) <= 20
    for r in top:
        assert abs(r.estimated_count - exact[r.term]) <= 0.001 * total
    kth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    must = {t for t, c in exact.items() if c > kth + 2 * 0.001 * total}
    assert must <= {r.term for r in top}


@pytest.mark.parametrize("source_dir", source_dirs())
def test_category_reports(spark, source_dir):
    assert_same(
        spark_rows(listings.category_rating_leaders(spark, source_dir)),
        counter(bf.category_rating_leaders(source_dir)),
        "leaders",
    )
    assert_same(
        spark_rows(listings.traveler_type_by_category(spark, source_dir)),
        counter(bf.traveler_type_by_category(source_dir)),
        "traveler mix",
    )


def test_rollup_levels(spark):
    source_dir = source_dirs()[0]
    cube = listings.category_city_rollup(spark, source_dir)
    levels = {r.level: 0 for r in cube.collect()}
    assert set(levels) == {"both", "category", "city", "total"}
    total = cube.where("level = 'total'").first()
    both = cube.where("level = 'both'").agg(F.sum("museums")).first()[0]
    assert total.museums == both


def test_sample_is_repeatable_and_within_bounds(spark):
    source_dir = source_dirs()[0]
    a = spark_rows(listings.sample_museums_by_category(spark, source_dir, 0.3, seed=7))
    b = spark_rows(listings.sample_museums_by_category(spark, source_dir, 0.3, seed=7))
    assert a == b
    staged = staging.stage_museums(spark, source_dir)
    cats = staging.stage_categories(spark, source_dir).where("category is not null")
    strata = {r.category: r["count"] for r in staged.join(cats, staged.museumname == cats.museum).groupBy("category").count().collect()}
    kept = Counter(row[0] for row in a.elements())
    for cat, n in strata.items():
        assert abs(kept.get(cat, 0) - 0.3 * n) <= 4 * math.sqrt(n * 0.3 * 0.7) + 1


@pytest.mark.parametrize("source_dir", source_dirs())
def test_quantiles_within_rank_error(spark, source_dir):
    readings = weather.valid_readings(spark, source_dir)
    values = {}
    for r in readings.select("country", "temperature").collect():
        values.setdefault(r.country, []).append(r.temperature)
    for r in weather.approx_temperature_quantiles(spark, source_dir).collect():
        xs = sorted(values[r.country])
        n = len(xs)
        assert r.readings == n
        for p, got in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            target = max(1, math.ceil(p * n))
            positions = [i + 1 for i, x in enumerate(xs) if x == got]
            assert positions and min(abs(pos - target) for pos in positions) <= (0 if n < 100 else 0.01 * n)


def test_fact_history_restricted_to_run_month_is_the_fact(spark):
    source_dir = source_dirs()[0]
    oct1 = dt.date(2012, 10, 1)
    history = star.museum_fact_history(spark, source_dir).where(F.col("date") == oct1)
    fact = star.museum_fact(spark, source_dir).drop("fact_id")
    assert_same(spark_rows(history, fact.columns), spark_rows(fact), "history at run month")


def test_star_reports_agree_with_fact(spark):
    source_dir = source_dirs()[0]
    model = star.star_model(spark, source_dir, "United States", dt.date(2012, 10, 1))
    without = star.museums_without_weather(spark, source_dir)
    no_weather_ids = {r.museum_id for r in without.collect()}
    facts = model.museum_fact.collect()
    assert no_weather_ids == {f.museum_id for f in facts if f.weather is None and f.museum_id in no_weather_ids}
    rollup = {r.city_id: r for r in star.fact_city_rollup(spark, source_dir).collect()}
    assert sum(r.fact_rows for r in rollup.values()) == len(facts)
    counts = {r.table_name: r.row_count for r in star.star_row_counts(spark, source_dir).collect()}
    assert counts["museum_fact"] == len(facts)
    assert counts["staging_traveler"] == 5 * counts["staging_category"] or counts["staging_traveler"] % 5 == 0
    samples = star.star_sample_rows(spark, source_dir, n=3).groupBy("table_name").count().collect()
    assert all(r["count"] == min(3, counts[r.table_name]) for r in samples)


def test_validate_keyed_docs_against_python(spark):
    source_dir = source_dirs()[0]
    got = {r.src_file: (r.valid, r.key_count, r.repeated_keys) for r in quality.validate_keyed_docs(spark, source_dir).collect()}
    for dataset in ("category", "traveler", "rating", "tag", "quote", "review"):
        for d in bf.table(source_dir, f"{dataset}_docs"):
            parsed = bf.parse_body(d["body"])
            if parsed is None:
                assert got[d["src_file"]] == (False, None, None)
            else:
                names = Counter(n for n, _ in parsed)
                assert got[d["src_file"]] == (True, len(parsed), sum(1 for c in names.values() if c > 1))


@pytest.mark.parametrize("source_dir", source_dirs())
def test_staging_reconciliation(spark, source_dir):
    got = {r.source: (r.raw_rows, r.bad_files, r.staged_rows) for r in staging.staging_reconciliation(spark, source_dir).collect()}
    assert got["museum"] == (len(bf.table(source_dir, "museum_listings")), 0, len(bf.staged_museums(source_dir)))
    for source in ("category", "traveler"):
        docs = bf.table(source_dir, f"{source}_docs")
        parsed = [bf.parse_body(d["body"]) for d in docs]
        raw = sum(len(p) for p in parsed if p is not None)
        bad = sum(1 for p in parsed if p is None)
        staged = len(bf.latest_entries(source_dir, source)) * (5 if source == "traveler" else 1)
        assert got[source] == (raw, bad, staged)


def test_unmatched_names(spark):
    import unicodedata

    source_dir = source_dirs()[0]
    listed = {r["MuseumName"] for r in bf.table(source_dir, "museum_listings") if r["MuseumName"] is not None}
    forms = {}
    for n in sorted(listed):
        forms.setdefault(unicodedata.normalize("NFC", n.strip()).lower(), n)
    expected = []
    for dataset in ("category", "traveler", "rating", "tag", "quote", "review"):
        for name in bf.latest_entries(source_dir, dataset):
            if name not in listed:
                expected.append((dataset, name, forms.get(unicodedata.normalize("NFC", name.strip()).lower())))
    assert_same(spark_rows(quality.unmatched_keyed_names(spark, source_dir)), counter(expected), "unmatched")


@pytest.mark.parametrize("source_dir", source_dirs())
def test_rating_and_traveler_forms(spark, source_dir):
    assert_same(spark_rows(staging.stage_ratings(spark, source_dir)), counter(bf.staged_ratings(source_dir)), "ratings")
    wide = bf.traveler_wide(source_dir)
    assert_same(spark_rows(staging.traveler_mix_wide(spark, source_dir)), counter(wide), "wide")
    maxes = [(n, max(v for v in vals if v is not None)) for n, *vals in wide if any(v is not None for v in vals)]
    assert_same(spark_rows(staging.museum_max_traveler_count(spark, source_dir)), counter(maxes), "max")
    assert_same(spark_rows(staging.stage_quotes(spark, source_dir)), counter(bf.exploded(source_dir, "quote")), "quotes")
    observed = {t for _, t, _ in bf.staged_travelers(source_dir)}
    got = [(r.type_id, r.type) for r in star.dim_traveler_observed(spark, source_dir).orderBy("type_id").collect()]
    assert got == list(enumerate(sorted(observed), start=1))


@pytest.mark.parametrize("source_dir", source_dirs())
def test_rating_histogram_and_keyword_effect(spark, source_dir):
    assert_same(
        spark_rows(listings.rating_histogram_mean(spark, source_dir)), counter(bf.rating_histogram_mean(source_dir)), "histogram"
    )
    assert_same(
        spark_rows(text.keyword_rating_effect(spark, source_dir, 5)), counter(bf.keyword_rating_effect(source_dir, 5)), "keyword"
    )


@pytest.mark.parametrize("source_dir", source_dirs())
def test_description_top_terms(spark, source_dir):
    assert_same(
        spark_rows(text.description_top_terms(spark, source_dir)), counter(bf.description_top_terms(source_dir)), "tfidf"
    )


def test_fact_rollups_against_python(spark):
    source_dir = source_dirs()[0]
    expected = bf.star(source_dir, "United States", dt.date(2012, 10, 1))
    names = {cid: name for cid, name, _ in expected["city"]}
    per_city = {}
    for _, mid, _, cid, rating, w, _, _ in expected["museum_fact"]:
        e = per_city.setdefault(cid, [0, set(), [], []])
        e[0] += 1
        e[1].add(mid)
        if rating is not None:
            e[2].append(rating)
        if w is not None and not math.isnan(w):
            e[3].append(w)
    rows = [
        (cid, names[cid], e[0], len(e[1]), sum(e[2]) / len(e[2]) if e[2] else None, sum(e[3]) / len(e[3]) if e[3] else None)
        for cid, e in per_city.items()
    ]
    assert_same(spark_rows(star.fact_city_rollup(spark, source_dir)), counter(rows), "fact rollup")
    tops = Counter((names[cid], t) for _, _, _, _, cid, _, t in expected["museum"] if t is not None)
    assert_same(
        spark_rows(star.top_traveler_by_city(spark, source_dir)), counter([(c, t, n) for (c, t), n in tops.items()]), "top by city"
    )


@pytest.mark.parametrize("source_dir", source_dirs())
def test_feed_and_scrape_reports(spark, source_dir):
    assert_same(spark_rows(weather.weather_delivery_lag(spark, source_dir)), counter(bf.weather_delivery_lag(source_dir)), "lag")
    assert_same(spark_rows(listings.scrape_coverage(spark, source_dir)), counter(bf.scrape_coverage(source_dir)), "scrapes")


@pytest.mark.parametrize("source_dir", source_dirs())
def test_tag_trend(spark, source_dir):
    assert_same(spark_rows(text.tag_trend_between_scrapes(spark, source_dir)), counter(bf.tag_trend(source_dir)), "tag trend")


@pytest.mark.parametrize("source_dir", source_dirs())
def test_review_keyword_by_city(spark, source_dir):
    assert_same(
        spark_rows(text.review_keyword_by_city(spark, source_dir)), counter(bf.review_keyword_by_city(source_dir)), "keywords"
    )
