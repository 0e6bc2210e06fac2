"""Physical plans: filters and columns reach the scan, no Python runs in the
hot jobs, clustered tables join without an exchange, and raw JSON files read
as documents."""

import contextlib
import io
import json
import re

from starmart.plans import listings, staging, star, text, weather
from starmart.sources.keyed_docs import read_keyed_json_files
from starmart.sources.raw_store import RAW_SCHEMAS
from tests.conftest import source_dirs


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_weather_filters_reach_the_scan(spark):
    plan = plan_of(staging.staged_weather(spark, source_dirs()[0]))
    assert "PushedFilters: [IsNotNull(Country), IsNotNull(dt), EqualTo(Country,United States), GreaterThanOrEqual(dt,2012-10-01)]" in plan
    assert "ReadSchema: struct<dt:date,AverageTemperature:double,City:string,Country:string>" in plan


def test_listing_scan_reads_only_used_columns(spark):
    plan = plan_of(staging.staged_museums(spark, source_dirs()[0]))
    assert "ReadSchema: struct<Address:string,MuseumName:string,Rating:double>" in plan


def test_no_python_in_hot_jobs(spark):
    sd = source_dirs()[0]
    for df in (
        staging.staged_travelers(spark, sd),
        staging.staged_reviews(spark, sd),
        listings.latest_listing_upsert(spark, sd),
        weather.rolling_12_month_mean(spark, sd),
        text.review_term_counts(spark, sd),
    ):
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_clustered_tables_join_without_exchange(spark):
    sd = source_dirs()[0]
    star.write_clustered_star(spark, sd, database="plan_test_clustered")
    m = spark.table("plan_test_clustered.museum")
    f = spark.table("plan_test_clustered.museum_fact")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(m.join(f, "city_id"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan


def test_read_keyed_json_files(spark, tmp_path):
    # Made-up document files: a valid object and a truncated one.
    (tmp_path / "a.json").write_text(json.dumps({"Hall": ["Art"], "Depot": ["History"]}))
    (tmp_path / "b.json").write_text('{"Lab": ["Sci')
    docs = read_keyed_json_files(spark, str(tmp_path))
    assert docs.count() == 2
    cats = staging.clean_categories(staging.keyed_docs.latest_entries(docs)).collect()
    assert sorted((r.museum, r.category) for r in cats) == [("Depot", "History"), ("Hall", "Art")]


TERM_QUERIES = [text.review_term_counts, text.keyword_rating_effect, text.review_keyword_by_city, text.description_top_terms]


def test_terms_of_a_text_are_counted_in_its_row(spark, tmp_path):
    # Made-up reviews; no listings.
    body = json.dumps({"Hall": ["old old hall", "Old", None], "Depot": ["old"], "Lab": []})
    docs = spark.createDataFrame([(body,)], "body string").selectExpr("'a.json' src_file", "timestamp'2013-01-01' loaded_at", "body")
    docs.write.parquet(str(tmp_path / "review_docs.parquet"))
    spark.createDataFrame([], RAW_SCHEMAS["museum_listings"]).write.parquet(str(tmp_path / "museum_listings.parquet"))
    for query in TERM_QUERIES:
        assert not re.search(r"Keys \[\d+\]: \[museum.*term#", plan_of(query(spark, str(tmp_path))))
    counts = text.review_term_counts(spark, str(tmp_path)).collect()
    assert {(r.term, r.occurrences, r.reviews, r.museums) for r in counts} == {("old", 4, 3, 2), ("hall", 1, 1, 1)}
