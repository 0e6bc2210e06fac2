"""The merged data set: right rows, and the same rows back from its CSV files."""

import pytest

from starmart.plans import listings, merged, staging
from tests.conftest import source_dirs
from tests.frames import assert_same, spark_rows


@pytest.mark.parametrize("source_dir", source_dirs())
def test_files_hold_the_merged_rows(spark, source_dir):
    rows = merged.merged_rows(spark, source_dir)
    found = merged.merged_museum_dataset(spark, source_dir)
    assert found.schema == rows.schema
    assert_same(spark_rows(found), spark_rows(rows), "merged")
    current = listings.latest_listing_upsert(spark, source_dir)
    key = ["museum_name", "address", "rating", "review_count"]
    assert_same(spark_rows(found, key), spark_rows(current, key), "listings")
    counts = {r[0]: tuple(r)[1:] for r in staging.traveler_mix_wide(spark, source_dir).collect()}
    tags = {r.name: r["items"] for r in staging.latest_doc_entries(spark, source_dir, "tag").collect()}
    for r in found.collect():
        assert (r.families, r.couples, r.solo, r.business, r.friends) == counts.get(r.museum_name, (None,) * 5)
        assert r.tags == tags.get(r.museum_name)


def test_odd_values_survive(spark, tmp_path):
    # Texts made up to break CSV files.
    texts = [None, "", " x ", '"', 'a""b"', "a\r\nb\rc\n", ",", "\\", '\\"', "é\t|", "NaN", "#", "null", "[]", "end\r", "\n"]
    table = spark.createDataFrame([(i, t, [t, None, "x"] if i else []) for i, t in enumerate(texts)], "n int, t string, l array<string>")
    merged.write_nested_csv(table, str(tmp_path / "csv"))
    assert sorted(map(tuple, merged.read_nested_csv(spark, str(tmp_path / "csv"), table.schema).collect())) == sorted(map(tuple, table.collect()))
