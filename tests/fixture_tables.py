"""Small raw tables written by tests, in the layout of the landed tables.

All names, addresses and readings are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

LISTING_COLUMNS = [
    ("mid", pa.string()),
    ("Address", pa.string()),
    ("Description", pa.string()),
    ("FeatureCount", pa.int32()),
    ("Fee", pa.string()),
    ("Langtitude", pa.float64()),
    ("Latitude", pa.float64()),
    ("LengthOfVisit", pa.string()),
    ("MuseumName", pa.string()),
    ("PhoneNum", pa.string()),
    ("Rank", pa.float64()),
    ("Rating", pa.float64()),
    ("ReviewCount", pa.string()),
    ("TotalThingsToDo", pa.string()),
    ("src_file", pa.string()),
    ("loaded_at", pa.timestamp("us", tz="UTC")),
]

WEATHER_COLUMNS = [
    ("dt", pa.date32()),
    ("AverageTemperature", pa.float64()),
    ("AverageTemperatureUncertainty", pa.float64()),
    ("City", pa.string()),
    ("Country", pa.string()),
    ("Latitude", pa.string()),
    ("Longitude", pa.string()),
    ("src_file", pa.string()),
    ("loaded_at", pa.timestamp("us", tz="UTC")),
]

DOC_COLUMNS = [("src_file", pa.string()), ("loaded_at", pa.timestamp("us", tz="UTC")), ("body", pa.string())]

LANDED = dt.datetime(2013, 1, 5, tzinfo=dt.timezone.utc)


def write_table(folder: str, name: str, columns, rows: list[dict]) -> None:
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema(columns)
    data = {c: [r.get(c) for r in rows] for c, _ in columns}
    pq.write_table(pa.table(data, schema=schema), f"{folder}/{name}.parquet")


def listing(mid, name, rating, address, src="museums/2013-01-05/listing-0.csv", at=LANDED, **extra):
    row = {"mid": str(mid), "MuseumName": name, "Rating": rating, "Address": address, "src_file": src, "loaded_at": at}
    row.update(extra)
    return row


def reading(d, temp, city, country, lat="1.00N", lon="1.00W", src="weather/bulk/201301/GLT-0.csv", at=LANDED, unc=0.5):
    return {
        "dt": d, "AverageTemperature": temp, "AverageTemperatureUncertainty": unc, "City": city,
        "Country": country, "Latitude": lat, "Longitude": lon, "src_file": src, "loaded_at": at,
    }


def doc(src, body, at=LANDED):
    return {"src_file": src, "loaded_at": at, "body": body if isinstance(body, str) else json.dumps(body)}


def empty_docs(folder: str, *datasets: str) -> None:
    for d in datasets:
        write_table(folder, f"{d}_docs", DOC_COLUMNS, [])


def hand_fixture(folder: str) -> str:
    """The hand-checked example: eight listings, nine readings, two documents."""
    oct1 = dt.date(2012, 10, 1)
    write_table(folder, "museum_listings", LISTING_COLUMNS, [
        listing(0, "Harbor Art Hall", 4.5, "1 Pier Rd, Portland, OR 97201"),
        listing(1, "Harbor Art Hall", 4.5, "1 Pier Rd, Portland, OR 97201"),
        listing(2, "Rail Depot", 4.0, "2 Track Ave, Suite 5, Austin, TX 78701"),
        listing(3, "St. Elmo Lab", 5.0, "Boise, ID 83702"),
        listing(4, "Quiet House", 3.5, "4 Elm St, Austin, TX 78702"),
        listing(5, "Lone Gallery", 3.0, "5 Oak St, Denver, CO 80202"),
        listing(6, "No Comma Hall", 4.0, "Somewhere"),
        listing(7, "Unrated Rooms", None, "7 Ash St, Reno, NV 89501"),
    ])
    write_table(folder, "weather_readings", WEATHER_COLUMNS, [
        reading(oct1, 11.5, "Portland", "United States", lat="45.52N"),
        reading(oct1, 9.0, "Portland", "United States", lat="43.66N"),
        reading(oct1, 15.0, "Portland", "Australia", lat="38.34S"),
        reading(dt.date(2012, 9, 1), 27.0, "Austin", "United States", lat="30.27N"),
        reading(oct1, 20.25, "Austin", "United States", lat="30.27N"),
        reading(oct1, 20.25, "Austin", "United States", lat="30.28N"),
        reading(dt.date(2012, 11, 1), 16.0, "Austin", "United States", lat="30.27N"),
        reading(oct1, None, "Denver", "United States", lat="39.74N"),
        reading(oct1, 25.0, "Miami", "United States", lat="25.76N"),
    ])
    write_table(folder, "category_docs", DOC_COLUMNS, [doc("category/2013-01-05/category-0.json", {
        "Harbor Art Hall": ["Art", "Museums"], "Rail Depot": ["History", "Art"],
        "St. Elmo Lab": ["Science"], "Quiet House": ["History"], "lone gallery": ["Military"]})])
    write_table(folder, "traveler_docs", DOC_COLUMNS, [doc("traveler/2013-01-05/traveler-0.json", {
        "Harbor Art Hall": ["1,204", "980", "15", "3", "77"], "Rail Depot": ["40", "40", "2", "1", "9"],
        "St. Elmo Lab": ["0", "0", "0", "0", "0"], "Ghost Wing": ["1", "2", "3", "4", "5", "6"]})])
    empty_docs(folder, "rating", "tag", "quote", "review")
    return folder
