"""Delivered files become raw tables once, whatever a stopped run left behind."""

import datetime as dt
import threading

import pytest

from starmart.schemas import LISTING_SCHEMA, WEATHER_SCHEMA
from starmart.sources import raw_store
from starmart.sources.commit_log import CommitLog
from starmart.sources.raw_store import FILE_LIST, RawStore

DAY = dt.datetime(2013, 1, 5)


def deliver(spark, folder, contents):
    """Write (table, name, text) as files and return their list."""
    rows = []
    for table, name, text in contents:
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
        rows.append((table, str(path), name, DAY))
    return spark.createDataFrame(rows, FILE_LIST)


@pytest.fixture
def store(spark, tmp_path):
    return RawStore(spark, str(tmp_path / "store"))


def test_csv_values_survive(spark, tmp_path, store):
    header = ",".join(LISTING_SCHEMA.fieldNames())
    # An invented museum whose description has quotes and line breaks, and one with values of the wrong type.
    lines = ['7,"1 Elm St, Troy, NY","He said ""hi"",\r\nthen\nleft ",3,"",NaN,1e1, 1 h ,Öl & Co ,,2.5,4.0,"1,204",9', "8,,,many,,x,y,,B,,,,,"]
    weather = ["2012-10-01,1.5,,Troy,US,1N,2W", "never,x,0.1,,US,,"]
    files = deliver(spark, tmp_path, [
        ("museum_listings", "a b+c%20é/one.csv", "\n".join([header, *lines]) + "\n"),
        ("weather_readings", "w.csv", "\n".join([",".join(WEATHER_SCHEMA.fieldNames()), *weather]) + "\n"),
        ("tag_docs", "t.json", '{"A":\n["x"]}\n'),
    ])
    store.load(files)
    first, second = sorted(store.table("museum_listings").collect(), key=lambda r: r.mid)
    assert first.Description == 'He said "hi",\r\nthen\nleft '
    assert (first.Fee, first.PhoneNum, first.LengthOfVisit, first.MuseumName) == ("", None, " 1 h ", "Öl & Co ")
    assert (first.Langtitude != first.Langtitude, first.Latitude, first.src_file) == (True, 10.0, "a b+c%20é/one.csv")
    assert (second.FeatureCount, second.Langtitude, second.MuseumName, second.Address) == (None, None, "B", None)
    readings = {r.dt: r for r in store.table("weather_readings").collect()}
    assert readings[dt.date(2012, 10, 1)].AverageTemperature == 1.5
    assert (readings[None].AverageTemperature, readings[None].AverageTemperatureUncertainty, readings[None].City) == (None, 0.1, None)
    assert [r.body for r in store.table("tag_docs").collect()] == ['{"A":\n["x"]}\n']
    assert store.table("quote_docs").count() == 0


def test_each_file_is_loaded_once(spark, tmp_path, store):
    files = deliver(spark, tmp_path, [("tag_docs", f"{i}.json", f'{{"A{i}":[]}}') for i in range(4)])

    def stop():
        raise KeyboardInterrupt

    assert store.load(files.where("src_file < '2'")) is not None
    with pytest.raises(KeyboardInterrupt):
        store.load(files, before_commit=stop)
    assert store.table("tag_docs").count() == 2
    assert store.load(files.union(files)) is not None
    assert store.load(files) is None
    assert sorted(r.src_file for r in store.table("tag_docs").collect()) == [f"{i}.json" for i in range(4)]
    assert store.loaded_files().count() == 4


def test_tables_load_side_by_side(spark, tmp_path, store, monkeypatch):
    together = threading.Barrier(2, timeout=60)
    read = raw_store.read_files
    monkeypatch.setattr(raw_store, "read_files", lambda *args: together.wait() >= 0 and read(*args))
    store.load(deliver(spark, tmp_path, [("tag_docs", "t.json", '{"A":[]}'), ("quote_docs", "q.json", '{"B":[]}')]))
    assert [store.table(t).count() for t in ("tag_docs", "quote_docs")] == [1, 1]


def test_unknown_table_is_refused(spark, tmp_path, store):
    with pytest.raises(ValueError, match="unknown"):
        store.load(deliver(spark, tmp_path, [("maps", "m.txt", "x")]))
    assert store.loads() == []


def test_records_keep_their_order(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path / "log"))
    assert log.records() == []
    for i in range(3):
        log.add(f"step{i}", {"n": i})
    assert log.records() == [(f"step{i}", {"n": i}) for i in range(3)]
