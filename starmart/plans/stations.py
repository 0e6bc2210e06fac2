"""Museums attached to their nearest weather station by coordinates.

The star schema matches weather by the bare city name, so same-named cities
multiply fact rows.  This job instead gives each museum row its nearest
station of the run country, by the equirectangular distance (latitude
difference, and longitude difference scaled by the cosine of the museum's
latitude, in degrees; reported in km).

Spark has no nearest-neighbour join, so places and stations are each cut into
bundles of about a thousand that lie close together.  The bounding boxes show
how far the nearest station of a bundle's places can be at most, and only the
stations of bundles that come that near are compared with them.  The result is
exact, and a task holds one bundle of places and the stations around it.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import is_valid_number
from starmart.operators.keys import with_dense_ids, with_positions
from starmart.operators.latest import latest_by_key
from starmart.plans import star
from starmart.plans.listings import LISTING_KEY, line_order
from starmart.plans.staging import DEFAULT_COUNTRY, DEFAULT_DATE, as_date
from starmart.plans.weather import STATION, current_readings
from starmart.sources.raw import read_listing_lines, read_weather_lines

KM_PER_DEGREE = 111.195
#: Places or stations that are compared side by side.
BUNDLE = 1000
#: Degrees allowed for rounding when boxes are compared.
SLACK = 1e-6


def parse_coordinate(text, positive: str, negative: str):
    """'43.57N' as 43.57 and '92.14W' as -92.14; null when malformed."""
    value = F.regexp_extract(text, r"^([0-9]+(?:\.[0-9]+)?)([A-Z])$", 1).try_cast("double")
    hemisphere = F.regexp_extract(text, r"^([0-9]+(?:\.[0-9]+)?)([A-Z])$", 2)
    return F.when(hemisphere == positive, value).when(hemisphere == negative, -value)


def station_points(spark: SparkSession, source_dir: str, country: str) -> DataFrame:
    """Distinct stations of a country with numeric coordinates."""
    current = current_readings(read_weather_lines(spark, source_dir)).where(F.col("country") == country)
    stations = current.select(*STATION).distinct()
    return stations.select(
        *STATION,
        parse_coordinate(F.col("latitude"), "N", "S").alias("s_lat"),
        parse_coordinate(F.col("longitude"), "E", "W").alias("s_lon"),
    ).where(F.col("s_lat").isNotNull() & F.col("s_lon").isNotNull())


def museum_points(spark: SparkSession, source_dir: str, museum_dim: DataFrame) -> DataFrame:
    """Museum rows with the coordinates of their listing's newest line."""
    lines = read_listing_lines(spark, source_dir).where(F.col("MuseumName").isNotNull() & F.col("Address").isNotNull())
    keyed = lines.select(
        F.col("MuseumName").alias("museum_name"),
        F.col("Address").alias("address"),
        F.col("Latitude").alias("m_lat"),
        F.col("Langtitude").alias("m_lon"),
        "loaded_at",
        "src_file",
        F.col("mid").try_cast("bigint").alias("mid_order"),
    )
    coords = latest_by_key(keyed, LISTING_KEY, line_order(), ["m_lat", "m_lon"])
    joined = museum_dim.join(
        coords, (museum_dim["museum_name"] == coords["museum_name"]) & (museum_dim["full_address"] == coords["address"])
    ).drop(coords["museum_name"])
    return joined.where(is_valid_number("m_lat") & is_valid_number("m_lon")).select(
        "museum_id", museum_dim["museum_name"], "city_id", "m_lat", "m_lon"
    )


def _bundled(points: DataFrame, lat: str, lon: str, strip: float) -> DataFrame:
    """Points with the ``bundle`` they belong to: runs along strips of ``strip`` degrees of latitude."""
    order = [F.floor(F.col(lat) / strip), F.col(lon), F.col(lat)]
    placed = with_positions(points, "__position", order)
    return placed.withColumn("bundle", F.expr(f"__position div {BUNDLE}")).drop("__position").checkpoint()


def _bundles_in_reach(places: DataFrame, stations: DataFrame) -> DataFrame:
    """(place_bundle, station_bundle): where the nearest stations of a bundle of places can be."""
    ends = lambda name: [F.min(name).alias(f"{name}_0"), F.max(name).alias(f"{name}_1")]
    m = places.groupBy(F.col("bundle").alias("place_bundle")).agg(*ends("m_lat"), *ends("m_lon"), *ends("scale"))
    s = stations.groupBy(F.col("bundle").alias("station_bundle")).agg(*ends("s_lat"), *ends("s_lon"))
    gap = lambda c: F.greatest(F.lit(0.0), F.col(f"s_{c}_0") - F.col(f"m_{c}_1"), F.col(f"m_{c}_0") - F.col(f"s_{c}_1"))
    span = lambda c: F.greatest(F.col(f"s_{c}_1") - F.col(f"m_{c}_0"), F.col(f"m_{c}_1") - F.col(f"s_{c}_0"))
    # One small row per bundle on both sides.
    boxes = m.crossJoin(s).select(
        "place_bundle",
        "station_bundle",
        F.hypot(gap("lat"), gap("lon") * F.col("scale_0")).alias("near"),
        F.hypot(span("lat"), span("lon") * F.col("scale_1")).alias("far"),
    )
    limit = boxes.groupBy("place_bundle").agg(F.min("far").alias("limit"))
    return boxes.join(limit, "place_bundle").where(F.col("near") <= F.col("limit") + SLACK).select("place_bundle", "station_bundle")


def _nearest_of_bundle(places: pd.DataFrame, stations: pd.DataFrame) -> pd.DataFrame:
    """The nearest station of each place; of equally near ones that with the lowest id."""
    stations = stations.sort_values("station_id")
    lat, lon, scale = (places[c].to_numpy()[:, None] for c in ("m_lat", "m_lon", "scale"))
    best, found = np.full(len(places), np.inf), np.full(len(places), stations["station_id"].min() if len(stations) else 0)
    for i in range(0, len(stations), BUNDLE):
        part = stations.iloc[i : i + BUNDLE]
        away = np.sqrt((part["s_lat"].to_numpy() - lat) ** 2 + ((part["s_lon"].to_numpy() - lon) * scale) ** 2)
        first = away.argmin(axis=1)
        nearest = away[np.arange(len(places)), first]
        found = np.where(nearest < best, part["station_id"].to_numpy()[first], found)
        best = np.fmin(best, nearest)
    near = places[["m_lat", "m_lon"]].assign(station_id=found)
    return near if len(stations) else near.iloc[:0]


def nearest_stations(museums: DataFrame, stations: DataFrame, cell: float = 3.0) -> DataFrame:
    """Exact nearest station per museum (ties by city, latitude, longitude).

    Bundles of places and stations follow strips of ``cell`` degrees.
    """
    scale = F.cos(F.radians("m_lat")).alias("scale")
    places = _bundled(museums.select("m_lat", "m_lon").distinct().select("*", scale), "m_lat", "m_lon", cell)
    stations = with_dense_ids(stations, "station_id", [F.col(c) for c in STATION])
    stations = _bundled(stations, "s_lat", "s_lon", cell)
    around = stations.select(F.col("bundle").alias("station_bundle"), "station_id", "s_lat", "s_lon")
    around = _bundles_in_reach(places, stations).join(around, "station_bundle").drop("station_bundle")
    near = places.groupBy("bundle").cogroup(around.groupBy("place_bundle")).applyInPandas(
        _nearest_of_bundle, "m_lat double, m_lon double, station_id int"
    )
    apart = F.pow(F.col("s_lat") - F.col("m_lat"), 2) + F.pow((F.col("s_lon") - F.col("m_lon")) * F.cos(F.radians("m_lat")), 2)
    return museums.join(near, ["m_lat", "m_lon"]).join(stations, "station_id").select(
        "museum_id", *STATION, (F.sqrt(apart) * KM_PER_DEGREE).alias("distance_km")
    )


def museum_weather_by_station(
    spark: SparkSession, source_dir: str, country: str = DEFAULT_COUNTRY, run_date: dt.date | str = DEFAULT_DATE
) -> DataFrame:
    """Each museum row of the star schema with its nearest station of the run
    country and that station's current temperature for the run month (null
    when the station has no reading that month)."""
    d = as_date(run_date)
    model = star.star_model(spark, source_dir, country, d)
    museums = museum_points(spark, source_dir, model.museum)
    stations = station_points(spark, source_dir, country)
    nearest = nearest_stations(museums, stations)
    month = current_readings(read_weather_lines(spark, source_dir)).where((F.col("country") == country) & (F.col("dt") == F.lit(d)))
    with_reading = nearest.join(month.select(*STATION, "temperature"), STATION, "left")
    named = museums.select("museum_id", "museum_name", "city_id").join(with_reading, "museum_id")
    return named.select(
        "museum_id",
        "museum_name",
        "city_id",
        F.col("city").alias("station_city"),
        F.col("latitude").alias("station_latitude"),
        F.col("longitude").alias("station_longitude"),
        "distance_km",
        F.col("temperature").alias("weather"),
    )


def _by_station_sql() -> str:
    from starmart.plans.star import STAR_SQL_CTES
    from starmart.plans.weather import CURRENT_READINGS_SQL

    return STAR_SQL_CTES + rf"""
    , readings AS ({CURRENT_READINGS_SQL}),
    stations AS (
      SELECT DISTINCT city, country, latitude, longitude,
             CASE regexp_extract(latitude, '^([0-9]+(\.[0-9]+)?)([A-Z])$', 3)
               WHEN 'N' THEN TRY_CAST(regexp_extract(latitude, '^([0-9]+(\.[0-9]+)?)([A-Z])$', 1) AS DOUBLE)
               WHEN 'S' THEN -TRY_CAST(regexp_extract(latitude, '^([0-9]+(\.[0-9]+)?)([A-Z])$', 1) AS DOUBLE) END AS s_lat,
             CASE regexp_extract(longitude, '^([0-9]+(\.[0-9]+)?)([A-Z])$', 3)
               WHEN 'E' THEN TRY_CAST(regexp_extract(longitude, '^([0-9]+(\.[0-9]+)?)([A-Z])$', 1) AS DOUBLE)
               WHEN 'W' THEN -TRY_CAST(regexp_extract(longitude, '^([0-9]+(\.[0-9]+)?)([A-Z])$', 1) AS DOUBLE) END AS s_lon
      FROM readings WHERE country = 'United States'),
    points AS (SELECT * FROM stations WHERE s_lat IS NOT NULL AND s_lon IS NOT NULL),
    coords AS (
      SELECT MuseumName AS museum_name, Address AS address, Latitude AS m_lat, Langtitude AS m_lon FROM (
        SELECT *, row_number() OVER (PARTITION BY MuseumName, Address
                                     ORDER BY loaded_at DESC, src_file DESC, TRY_CAST(mid AS BIGINT) DESC) AS rn
        FROM museum_listings WHERE MuseumName IS NOT NULL AND Address IS NOT NULL) WHERE rn = 1),
    located AS (
      SELECT m.museum_id, m.museum_name, m.city_id, c.m_lat, c.m_lon FROM museum m
      JOIN coords c ON m.museum_name = c.museum_name AND m.full_address = c.address
      WHERE c.m_lat IS NOT NULL AND NOT isnan(c.m_lat) AND c.m_lon IS NOT NULL AND NOT isnan(c.m_lon)),
    scored AS (
      SELECT l.*, p.city, p.country, p.latitude, p.longitude,
             sqrt(pow(p.s_lat - l.m_lat, 2) + pow((p.s_lon - l.m_lon) * cos(radians(l.m_lat)), 2)) AS d
      FROM located l, points p),
    best AS (
      SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY museum_id ORDER BY d, city, latitude, longitude) AS rn
                     FROM scored) WHERE rn = 1)
    SELECT b.museum_id, b.museum_name, b.city_id, b.city AS station_city, b.latitude AS station_latitude,
           b.longitude AS station_longitude, b.d * {KM_PER_DEGREE} AS distance_km, r.temperature AS weather
    FROM best b LEFT JOIN readings r ON r.city = b.city AND r.country = b.country AND r.latitude = b.latitude
         AND r.longitude = b.longitude AND r.dt = DATE '2012-10-01'
    """


# Plain SQL (DuckDB dialect) stating museum_weather_by_station for the default
# country and run month, by comparing every museum with every station.
WEATHER_BY_STATION_SQL = _by_station_sql()
