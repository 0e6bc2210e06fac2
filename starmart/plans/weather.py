"""Monthly temperature analytics over current station readings.

A station is (City, Country, Latitude, Longitude) as written, and a
station-month adds ``dt``.  Corrections and late deliveries arrive as later
lines, so the current reading of a station-month is its line with the greatest
(loaded_at, src_file), then the greatest temperature (NaN highest, null
lowest).  Every analysis below starts from those current readings.

Per-station windows are bounded by a station's series (at most twelve
readings a year), so they never gather a large share of the table in a task;
country- and city-level figures are plain aggregations with partial
aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.text import is_valid_number, strip_ws
from starmart.operators.latest import latest_by_key
from starmart.plans.staging import STAGED_WEATHER_SQL, store_table
from starmart.session import scratch_dir
from starmart.sources.raw import read_weather_lines

STATION = ["city", "country", "latitude", "longitude"]


def reading_rows(lines: DataFrame) -> DataFrame:
    """Dated weather lines as readings: station columns, dt, temperature,
    uncertainty and the merge order (loaded_at, src_file)."""
    return lines.where(F.col("dt").isNotNull()).select(
        F.col("City").alias("city"),
        F.col("Country").alias("country"),
        F.col("Latitude").alias("latitude"),
        F.col("Longitude").alias("longitude"),
        "dt",
        F.col("AverageTemperature").alias("temperature"),
        F.col("AverageTemperatureUncertainty").alias("uncertainty"),
        "loaded_at",
        "src_file",
    )


def reading_order():
    """Merge order of readings: loaded_at, src_file, then the temperature
    (NaN highest, null lowest) and uncertainty."""
    return [F.col("loaded_at"), F.col("src_file"), F.col("temperature"), F.col("uncertainty")]


def current_readings(lines: DataFrame) -> DataFrame:
    """One row per station-month: the reading that stands after corrections."""
    return latest_by_key(reading_rows(lines), [*STATION, "dt"], reading_order(), ["temperature", "uncertainty", "loaded_at"])


def merge_current_readings(current: DataFrame, lines: DataFrame) -> DataFrame:
    """Insert-or-replace new weather lines into a current-readings table that
    keeps the merge order (loaded_at, src_file); a line replaces the stored
    reading only if it ranks higher, so late and corrected lines land right."""
    incoming = reading_rows(lines)
    both = current.select(*incoming.columns).unionByName(incoming)
    return latest_by_key(both, [*STATION, "dt"], reading_order(), ["temperature", "uncertainty", "loaded_at", "src_file"])


def weather_latest_upsert(
    spark: SparkSession, source_dir: str, table_dir: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Merge the source's lines into the current-readings table: one row per station and month.

    ``table_dir`` is the table as an earlier call stored it (none at first);
    the merged table is stored in the new folder ``output_dir`` and returned.
    """
    lines = read_weather_lines(spark, source_dir)
    if table_dir is None:
        values = ["temperature", "uncertainty", "loaded_at", "src_file"]
        merged = latest_by_key(reading_rows(lines), [*STATION, "dt"], reading_order(), values)
    else:
        merged = merge_current_readings(spark.read.parquet(table_dir), lines)
    return store_table(merged, output_dir, "current-readings").drop("src_file")


def valid_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current readings whose temperature is neither null nor NaN."""
    return current_readings(read_weather_lines(spark, source_dir)).where(is_valid_number("temperature"))


def city_monthly_temperature(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly temperature per city name, over all its stations."""
    return valid_readings(spark, source_dir).groupBy("city", "country", "dt").agg(
        F.count(F.lit(1)).alias("station_count"),
        F.avg("temperature").alias("mean_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
    )


def station_climatology(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long-run mean temperature per station and calendar month."""
    readings = valid_readings(spark, source_dir).withColumn("month", F.month("dt"))
    return readings.groupBy(*STATION, "month").agg(
        F.count(F.lit(1)).alias("reading_count"), F.avg("temperature").alias("mean_temperature")
    )


def temperature_anomaly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each reading's departure from its station's mean for that calendar month."""
    readings = valid_readings(spark, source_dir)
    clim = F.avg("temperature").over(Window.partitionBy(*STATION, F.month("dt")))
    return readings.select(*STATION, "dt", "temperature", (F.col("temperature") - clim).alias("anomaly"))


def station_warming_trend(spark: SparkSession, source_dir: str, min_years: int = 30) -> DataFrame:
    """Least-squares warming rate per station over its complete years."""
    readings = valid_readings(spark, source_dir).withColumn("year", F.year("dt"))
    years = readings.groupBy(*STATION, "year").agg(
        F.countDistinct(F.month("dt")).alias("__months"), F.avg("temperature").alias("annual_mean")
    )
    complete = years.where(F.col("__months") == 12)
    per_station = complete.groupBy(*STATION).agg(
        F.count(F.lit(1)).cast("int").alias("years_used"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        (F.regr_slope("annual_mean", F.col("year").cast("double")) * 10).alias("slope_per_decade"),
    )
    return per_station.where(F.col("years_used") >= min_years)


def warmest_month_per_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each station's warmest reading(s) of every year, ties kept."""
    readings = valid_readings(spark, source_dir).withColumn("year", F.year("dt"))
    year_max = F.max("temperature").over(Window.partitionBy(*STATION, "year"))
    return (
        readings.withColumn("__max", year_max)
        .where(F.col("temperature") == F.col("__max"))
        .select(*STATION, "year", "dt", "temperature")
    )


def rolling_12_month_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing twelve-month mean per station, over the months present."""
    readings = valid_readings(spark, source_dir).withColumn("__m", F.year("dt") * 12 + F.month("dt"))
    trailing = Window.partitionBy(*STATION).orderBy("__m").rangeBetween(-11, 0)
    return readings.select(
        *STATION,
        "dt",
        F.count(F.lit(1)).over(trailing).cast("int").alias("readings_used"),
        F.avg("temperature").over(trailing).alias("rolling_mean"),
    )


def year_over_year_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change against the same station's reading exactly twelve months before.

    An equi-join on (station, year - 1, month, day): a reading on a day that
    did not exist a year earlier (29 February) has no previous reading.
    """
    current = current_readings(read_weather_lines(spark, source_dir))
    now = current.where(is_valid_number("temperature")).select(
        *STATION,
        "dt",
        "temperature",
        (F.year("dt") - 1).alias("__y"),
        F.month("dt").alias("__mo"),
        F.dayofmonth("dt").alias("__d"),
    )
    before = current.select(
        *[F.col(c).alias(f"p_{c}") for c in STATION],
        F.year("dt").alias("p_y"),
        F.month("dt").alias("p_mo"),
        F.dayofmonth("dt").alias("p_d"),
        F.when(is_valid_number("temperature"), F.col("temperature")).alias("previous"),
    )
    cond = [now[c] == before[f"p_{c}"] for c in STATION] + [
        now["__y"] == before["p_y"],
        now["__mo"] == before["p_mo"],
        now["__d"] == before["p_d"],
    ]
    joined = now.join(before, cond, "left")
    return joined.select(
        *STATION, "dt", "temperature", "previous", (F.col("temperature") - F.col("previous")).alias("change")
    )


def station_gap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coverage of each station's monthly series: span, present, missing,
    longest run of missing months."""
    months = (
        valid_readings(spark, source_dir)
        .select(*STATION, F.trunc("dt", "month").alias("month"))
        .distinct()
        .withColumn("__m", F.year("month") * 12 + F.month("month"))
    )
    prev = F.lag("__m").over(Window.partitionBy(*STATION).orderBy("__m"))
    gaps = months.withColumn("__gap", F.coalesce(F.col("__m") - prev - 1, F.lit(0)))
    per_station = gaps.groupBy(*STATION).agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("months_present"),
        (F.max("__m") - F.min("__m") + 1 - F.count(F.lit(1))).cast("int").alias("months_missing"),
        F.max("__gap").cast("int").alias("longest_gap"),
    )
    return per_station


def same_named_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """City names that cover several station locations within a country."""
    lines = read_weather_lines(spark, source_dir)
    per_location = lines.groupBy("City", "Country", "Latitude", "Longitude").agg(F.count(F.lit(1)).alias("__n"))
    per_city = per_location.groupBy("City", "Country").agg(
        F.count(F.lit(1)).alias("station_count"), F.sum("__n").alias("row_count")
    )
    return per_city.where(F.col("station_count") > 1).select(
        F.col("City").alias("city"), F.col("Country").alias("country"), "station_count", "row_count"
    )


def approx_temperature_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 100_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of current readings per country.

    ``percentile_approx`` keeps a mergeable sketch per group; its rank error is
    at most n / accuracy, and groups smaller than the sketch are exact.
    """
    readings = valid_readings(spark, source_dir)
    q = F.percentile_approx("temperature", [0.05, 0.5, 0.95], accuracy)
    per_country = readings.groupBy("country").agg(F.count(F.lit(1)).alias("readings"), q.alias("__q"))
    return per_country.select(
        "country", "readings", F.col("__q")[0].alias("p05"), F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p95")
    )


def flag_weather_lines(lines: DataFrame) -> DataFrame:
    """Lines with one row per failed check: (line columns..., reason).

    A repeated line (equal in every column to an earlier line of its file)
    contributes one 'repeated_line' row per extra copy.
    """
    coord_lat = F.col("Latitude").rlike(r"^[0-9]+\.[0-9]{2}[NS]\z")
    coord_lon = F.col("Longitude").rlike(r"^[0-9]+\.[0-9]{2}[EW]\z")
    checks = {
        "no_date": F.col("dt").isNull(),
        "mid_month": F.col("dt").isNotNull() & (F.dayofmonth("dt") != 1),
        "no_temperature": F.col("AverageTemperature").isNull(),
        "nan_temperature": F.isnan("AverageTemperature"),
        "city_space": F.col("City") != strip_ws("City"),
        "bad_coordinate": ~F.coalesce(coord_lat & coord_lon, F.lit(False)),
    }
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()]),
        lambda r: r.isNotNull(),
    )
    per_line = lines.select(*lines.columns, F.explode(reasons).alias("reason"))
    copies = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
    repeats = copies.select(
        *lines.columns, F.explode(F.array_repeat(F.lit("repeated_line"), (F.col("__n") - 1).cast("int"))).alias("reason")
    )
    return per_line.unionByName(repeats)


def validate_weather(spark: SparkSession, source_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Failing weather lines counted per source file and reason.

    The failing lines, all columns plus reason, are first written to
    ``quarantine_dir`` (a new folder under the checkpoint root by default);
    the counts are read from there."""
    target = quarantine_dir or scratch_dir(spark, "quarantine-weather")
    flag_weather_lines(read_weather_lines(spark, source_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).groupBy("src_file", "reason").agg(F.count(F.lit(1)).alias("row_count"))



def utc_month(ts) -> "F.Column":
    """First day of the UTC month of a timestamp, whatever the session zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
    return F.trunc(day, "month")


def weather_delivery_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late each weather feed delivers its readings.

    Per feed (the folder after ``weather/`` in src_file: bulk, monthly,
    corrections) and delivery month (UTC month of loaded_at): the lines
    delivered, those with a reading month, and the lag in months between a
    reading's month and its delivery.  A month normally arrives in the next
    month, so ``late_lines`` counts lags above one."""
    lines = read_weather_lines(spark, source_dir)
    delivered = utc_month(F.col("loaded_at"))
    lag = (F.year(delivered) * 12 + F.month(delivered)) - (F.year("dt") * 12 + F.month("dt"))
    rows = lines.select(
        F.regexp_extract("src_file", r"^weather/([^/]+)/", 1).alias("feed"),
        delivered.alias("delivered_month"),
        lag.alias("lag"),
    )
    return rows.groupBy("feed", "delivered_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("lag").alias("dated_lines"),
        F.count(F.when(F.col("lag") > 1, 1)).alias("late_lines"),
        F.max("lag").alias("max_lag_months"),
        F.avg("lag").alias("mean_lag_months"),
    )

# ---------------------------------------------------------------- results stated in SQL
# Plain SQL (DuckDB dialect) stating what the jobs above return, over the raw
# table registered as view ``weather_readings``; tests compare the two.

CURRENT_READINGS_SQL = """
SELECT City AS city, Country AS country, Latitude AS latitude, Longitude AS longitude, dt,
       AverageTemperature AS temperature, AverageTemperatureUncertainty AS uncertainty, loaded_at
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY City, Country, Latitude, Longitude, dt
      ORDER BY loaded_at DESC, src_file DESC, AverageTemperature DESC NULLS LAST,
               AverageTemperatureUncertainty DESC NULLS LAST) AS rn
  FROM weather_readings WHERE dt IS NOT NULL)
WHERE rn = 1
"""

_VALID_READINGS = f"""
WITH cur AS ({CURRENT_READINGS_SQL}),
valid AS (SELECT * FROM cur WHERE temperature IS NOT NULL AND NOT isnan(temperature))
"""

CITY_MONTHLY_TEMPERATURE_SQL = _VALID_READINGS + """
SELECT city, country, dt, count(*) AS station_count, avg(temperature) AS mean_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM valid GROUP BY city, country, dt
"""

STATION_CLIMATOLOGY_SQL = _VALID_READINGS + """
SELECT city, country, latitude, longitude, CAST(month(dt) AS INTEGER) AS month,
       count(*) AS reading_count, avg(temperature) AS mean_temperature
FROM valid GROUP BY city, country, latitude, longitude, month(dt)
"""

TEMPERATURE_ANOMALY_SQL = _VALID_READINGS + """
SELECT city, country, latitude, longitude, dt, temperature,
       temperature - avg(temperature) OVER (PARTITION BY city, country, latitude, longitude, month(dt)) AS anomaly
FROM valid
"""

STATION_WARMING_TREND_SQL = _VALID_READINGS + """
, years AS (
  SELECT city, country, latitude, longitude, year(dt) AS year,
         count(DISTINCT month(dt)) AS months, avg(temperature) AS annual_mean
  FROM valid GROUP BY city, country, latitude, longitude, year(dt))
SELECT city, country, latitude, longitude, CAST(count(*) AS INTEGER) AS years_used,
       CAST(min(year) AS INTEGER) AS first_year, CAST(max(year) AS INTEGER) AS last_year,
       10 * regr_slope(annual_mean, CAST(year AS DOUBLE)) AS slope_per_decade
FROM years WHERE months = 12
GROUP BY city, country, latitude, longitude HAVING count(*) >= 30
"""

WARMEST_MONTH_PER_STATION_SQL = _VALID_READINGS + """
SELECT city, country, latitude, longitude, CAST(year(dt) AS INTEGER) AS year, dt, temperature
FROM (SELECT *, max(temperature) OVER (PARTITION BY city, country, latitude, longitude, year(dt)) AS m FROM valid)
WHERE temperature = m
"""

ROLLING_12_MONTH_MEAN_SQL = _VALID_READINGS + """
SELECT city, country, latitude, longitude, dt,
       CAST(count(*) OVER w AS INTEGER) AS readings_used, avg(temperature) OVER w AS rolling_mean
FROM (SELECT *, year(dt) * 12 + month(dt) AS m FROM valid)
WINDOW w AS (PARTITION BY city, country, latitude, longitude ORDER BY m RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
"""

YEAR_OVER_YEAR_CHANGE_SQL = f"""
WITH cur AS ({CURRENT_READINGS_SQL})
SELECT a.city, a.country, a.latitude, a.longitude, a.dt, a.temperature,
       CASE WHEN NOT isnan(b.temperature) THEN b.temperature END AS previous,
       a.temperature - CASE WHEN NOT isnan(b.temperature) THEN b.temperature END AS change
FROM cur a LEFT JOIN cur b
  ON a.city = b.city AND a.country = b.country AND a.latitude = b.latitude AND a.longitude = b.longitude
 AND year(b.dt) = year(a.dt) - 1 AND month(b.dt) = month(a.dt) AND day(b.dt) = day(a.dt)
WHERE a.temperature IS NOT NULL AND NOT isnan(a.temperature)
"""

STATION_GAP_REPORT_SQL = _VALID_READINGS + """
, months AS (SELECT DISTINCT city, country, latitude, longitude, date_trunc('month', dt) AS month,
                    year(dt) * 12 + month(dt) AS m FROM valid),
gaps AS (SELECT *, coalesce(m - lag(m) OVER (PARTITION BY city, country, latitude, longitude ORDER BY m) - 1, 0) AS gap FROM months)
SELECT city, country, latitude, longitude, CAST(min(month) AS DATE) AS first_month, CAST(max(month) AS DATE) AS last_month,
       CAST(count(*) AS INTEGER) AS months_present, CAST(max(m) - min(m) + 1 - count(*) AS INTEGER) AS months_missing,
       CAST(max(gap) AS INTEGER) AS longest_gap
FROM gaps GROUP BY city, country, latitude, longitude
"""

SAME_NAMED_STATIONS_SQL = """
SELECT City AS city, Country AS country, count(DISTINCT (Latitude, Longitude)) AS station_count, count(*) AS row_count
FROM weather_readings GROUP BY City, Country HAVING count(DISTINCT (Latitude, Longitude)) > 1
"""


WEATHER_CHECKS_SQL = r"""
WITH lines AS (SELECT * FROM weather_readings),
flags AS (
  SELECT src_file, 'no_date' AS reason FROM lines WHERE dt IS NULL
  UNION ALL SELECT src_file, 'mid_month' FROM lines WHERE day(dt) <> 1
  UNION ALL SELECT src_file, 'no_temperature' FROM lines WHERE AverageTemperature IS NULL
  UNION ALL SELECT src_file, 'nan_temperature' FROM lines WHERE isnan(AverageTemperature)
  UNION ALL SELECT src_file, 'city_space' FROM lines WHERE regexp_matches(City, '^\s|\s$')
  UNION ALL SELECT src_file, 'bad_coordinate' FROM lines
     WHERE NOT (regexp_full_match(Latitude, '[0-9]+\.[0-9]{2}[NS]') AND regexp_full_match(Longitude, '[0-9]+\.[0-9]{2}[EW]'))
  UNION ALL SELECT src_file, 'repeated_line' FROM (
     SELECT src_file, count(*) - 1 AS extra FROM lines
     GROUP BY dt, AverageTemperature, AverageTemperatureUncertainty, City, Country, Latitude, Longitude, src_file, loaded_at
     HAVING count(*) > 1), unnest(range(extra)))
SELECT src_file, reason, count(*) AS row_count FROM flags GROUP BY src_file, reason
"""

STAGED_WEATHER_BY_CITY_SQL = f"SELECT dt, averagetemperature, country, city FROM ({STAGED_WEATHER_SQL})"

WEATHER_DELIVERY_LAG_SQL = r"""
WITH l AS (
  SELECT regexp_extract(src_file, '^weather/([^/]+)/', 1) AS feed,
         CAST(date_trunc('month', loaded_at AT TIME ZONE 'UTC') AS DATE) AS delivered_month, dt
  FROM weather_readings),
g AS (SELECT *, (year(delivered_month) * 12 + month(delivered_month)) - (year(dt) * 12 + month(dt)) AS lag FROM l)
SELECT feed, delivered_month, count(*) AS lines, count(lag) AS dated_lines, count(CASE WHEN lag > 1 THEN 1 END) AS late_lines,
       max(lag) AS max_lag_months, avg(lag) AS mean_lag_months
FROM g GROUP BY feed, delivered_month
"""

COUNTRY_MONTHLY_MEAN_SQL = _VALID_READINGS + """
SELECT country, dt, count(*) AS station_count, avg(temperature) AS mean_temperature FROM valid GROUP BY country, dt
"""
