"""Declared schemas and fixed vocabularies of the museum pipeline."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of one listing scrape line, in file order, as declared for the CSV files.
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("mid", T.StringType()),
        T.StructField("Address", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("FeatureCount", T.IntegerType()),
        T.StructField("Fee", T.StringType()),
        T.StructField("Langtitude", T.DoubleType()),
        T.StructField("Latitude", T.DoubleType()),
        T.StructField("LengthOfVisit", T.StringType()),
        T.StructField("MuseumName", T.StringType()),
        T.StructField("PhoneNum", T.StringType()),
        T.StructField("Rank", T.DoubleType()),
        T.StructField("Rating", T.DoubleType()),
        T.StructField("ReviewCount", T.StringType()),
        T.StructField("TotalThingsToDo", T.StringType()),
    ]
)

# Columns of one monthly temperature line, in file order.
WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.DateType()),
        T.StructField("AverageTemperature", T.DoubleType()),
        T.StructField("AverageTemperatureUncertainty", T.DoubleType()),
        T.StructField("City", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("Latitude", T.StringType()),
        T.StructField("Longitude", T.StringType()),
    ]
)

# Provenance columns carried by every landed line or document.
PROVENANCE = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

KEYED_DOC_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Traveler types, in the order their counts appear in a traveler document.
TRAVELER_TYPES = ("families", "couples", "solo", "business", "friends")

# Rating histogram levels, in the order their counts appear in a rating document.
RATING_LEVELS = ("excellent", "very_good", "average", "poor", "terrible")

# Stars given by each rating level, in RATING_LEVELS order.
RATING_STARS = (5, 4, 3, 2, 1)

# The six keyed document sets and the tables that hold them.
KEYED_DATASETS = ("category", "traveler", "rating", "tag", "quote", "review")

# Staging and star tables: DDL column lists in table order.
STAR_TABLE_DDL = {
    "staging_category": "museum STRING, category STRING",
    "staging_traveler": "museum STRING, type STRING, number INT",
    "staging_weather": "dt DATE, averagetemperature DOUBLE, city STRING, country STRING",
    "staging_museum": "museumname STRING, rating DOUBLE, city STRING, address STRING",
    "city": "city_id INT, city_name STRING, country STRING",
    "category": "category_id INT, category STRING",
    "traveler": "type_id INT, type STRING",
    "weather": "city_id INT, weather_date DATE, weather DOUBLE",
    "museum": (
        "museum_id INT, museum_name STRING, category_id INT, full_address STRING, "
        "city_id INT, rating DOUBLE, traveler STRING"
    ),
    "museum_fact": (
        "fact_id INT, museum_id INT, category_id INT, city_id INT, rating DOUBLE, "
        "weather DOUBLE, traveler_type_id INT, date DATE"
    ),
}

# Table order used by the row-count and sample reports.
STAR_TABLES = (
    "staging_category",
    "staging_traveler",
    "staging_weather",
    "staging_museum",
    "city",
    "category",
    "traveler",
    "weather",
    "museum",
    "museum_fact",
)

# Columns declared NOT NULL; loading a null into one of them fails the job.
REQUIRED_COLUMNS = {
    "city": ("city_id", "city_name", "country"),
    "category": ("category_id", "category"),
    "traveler": ("type_id", "type"),
    "museum": ("museum_id", "museum_name", "category_id", "full_address", "city_id"),
    "museum_fact": ("fact_id", "museum_id", "category_id", "city_id"),
}


def ddl_columns(table: str) -> list[str]:
    """Column names of a staging or star table, in table order."""
    return [part.strip().split(" ")[0] for part in STAR_TABLE_DDL[table].split(",")]


_DDL_TYPES = {
    "STRING": T.StringType(),
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
}


def table_schema(table: str) -> T.StructType:
    """StructType of a staging or star table, from its DDL column list."""
    fields = []
    for part in STAR_TABLE_DDL[table].split(","):
        name, type_name = part.strip().split(" ")
        fields.append(T.StructField(name, _DDL_TYPES[type_name]))
    return T.StructType(fields)
