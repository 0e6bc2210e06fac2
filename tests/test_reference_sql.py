"""Jobs against the plain SQL that states their results, run in DuckDB over
the same raw tables."""

import duckdb
import pytest

from starmart.plans import listings, star, text, weather
from tests.conftest import source_dirs


def duck_for(source_dir: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in ("museum_listings", "weather_readings", "category_docs", "traveler_docs", "rating_docs",
              "tag_docs", "quote_docs", "review_docs"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("source_dir", source_dirs())
def test_approx_distinct_names_within_bound(spark, source_dir):
    got = {r["city"]: r for r in listings.approx_distinct_names_per_city(spark, source_dir).collect()}
    exact = duck_for(source_dir).sql(listings.APPROX_DISTINCT_NAMES_EXACT_SQL).fetchall()
    assert len(got) == len(exact)
    for city, rows, distinct in exact:
        assert got[city]["rows"] == rows
        assert abs(got[city]["distinct_names"] - distinct) <= 0.05 * distinct + 1
    assert abs(sum(r["distinct_names"] for r in got.values()) - sum(e[2] for e in exact)) <= 0.05 * sum(e[2] for e in exact)
