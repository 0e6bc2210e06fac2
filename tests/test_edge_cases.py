"""Edge cases of the cleaning rules, each on a few made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions import city_from_address, parse_count
from starmart.plans import staging
from starmart.sources import keyed_docs
from tests import fixture_tables as ft


def test_city_from_address(spark):
    df = spark.createDataFrame(
        [("a,b,c",), (None,), ("a, , c",), ("1 Main, Austin, TX 1",), ("Unknown",), ("x,  Reno , NV",)], "a string"
    )
    got = [r[0] for r in df.select(city_from_address("a")).collect()]
    assert got == [None, None, "", "Austin", None, " Reno "]


def test_parse_count(spark):
    vals = [" 7 ", "1,204", "", "1.5", "3000000000", None, "-3", "abc", "\t12\n"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(parse_count("v")).collect()]
    assert got == [7, 1204, None, None, None, None, -3, None, 12]


def test_keyed_entry_rules(spark):
    # Made-up bodies, some deliberately broken: truncated, concatenated, numeric items.
    docs = spark.createDataFrame(
        [
            ("b.json", None, '{"A": ["x"], "A": ["y"], "B": []}'),
            ("a.json", None, '{"A": ["early"], "C": [null, "z"]}'),
            ("c.json", None, '{"A": ["cut"'),
            ("d.json", None, '{"D": ["d"]}{"E": ["e"]}'),
            ("e.json", None, '{"F": [1, 2]}'),
            ("f.json", None, '  {"G": ["\\u00e9"]}  '),
            ("g.json", None, '{"H": ["x"]}] garbage'),
            ("h.json", None, '{"I": ["x"]}],[{"J": ["y"]}'),
            ("i.json", None, '{"K": ["x"]}},"z": 1'),
        ],
        "src_file string, loaded_at timestamp, body string",
    )
    latest = {r.name: r["items"] for r in keyed_docs.latest_entries(docs).collect()}
    assert latest == {"A": ["y"], "B": [], "C": [None, "z"], "G": ["é"]}
    summary = {r.src_file: (r.valid, r.key_count, r.repeated_keys) for r in keyed_docs.doc_summary(docs).collect()}
    assert summary == {
        "b.json": (True, 3, 1), "a.json": (True, 2, 0), "c.json": (False, None, None),
        "d.json": (False, None, None), "e.json": (False, None, None), "f.json": (True, 1, 0),
        "g.json": (False, None, None), "h.json": (False, None, None), "i.json": (False, None, None),
    }
    cats = {r.museum: r.category for r in staging.clean_categories(keyed_docs.latest_entries(docs)).collect()}
    assert cats == {"A": "y", "B": None, "C": None, "G": "é"}


def test_weather_keeps_nulls_and_nan_once(spark, tmp_path):
    d = dt.date(2012, 10, 1)
    folder = str(tmp_path)
    ft.write_table(folder, "weather_readings", ft.WEATHER_COLUMNS, [
        ft.reading(d, float("nan"), "X", "United States"),
        ft.reading(d, float("nan"), "X", "United States", lat="2.00N"),
        ft.reading(d, None, "X", "United States"),
        ft.reading(d, None, "X", "United States", lat="3.00N"),
        ft.reading(d, 1.0, "X ", "United States"),
        ft.reading(d, 1.0, "X", "united states"),
        ft.reading(None, 1.0, "X", "United States"),
    ])
    got = staging.stage_weather(spark, folder).collect()
    assert len(got) == 3
    assert sorted(r.city for r in got) == ["X", "X", "X "]
