"""Monthly temperatures of the year after the readings end, for planning later trips.

A forecast is the station's mean for the calendar month plus a share of its recent
drift, the mean distance of its last years' readings from those means.  The share is
the one that served best when earlier years were forecast in the same way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.staging import as_date, store_table
from starmart.plans.weather import STATION, valid_readings
from starmart.session import checkpoint_root

#: Shares of the recent drift that are tried; the first is the plain mean of the calendar month.
DRIFT_SHARES = (0.0, 0.25, 0.5, 0.75, 1.0)
RECENT_YEARS = 10
TESTED_YEARS = 8
MIN_READINGS = 24


def station_years(readings: DataFrame, first_month: dt.date | str, tested_years: int = TESTED_YEARS) -> DataFrame:
    """(station, years_back, drift, months) with each month's number, mean and, where known, its temperature.

    Year 0 starts at ``first_month``; year k starts k years earlier and knows only what
    was read before its own start.  Stations with fewer than 24 readings by then have no
    row.  All years come from one pass over the readings, aggregated before the shuffle.
    """
    value, none = F.col("temperature"), F.lit(None).cast("double")

    def year(back: int) -> Column:
        start = F.add_months(F.lit(as_date(first_month)), -12 * back)
        known, recent = F.col("dt") < start, F.col("dt") >= F.add_months(start, -12 * RECENT_YEARS)
        within = ~known & (F.col("dt") < F.add_months(start, 12))
        return F.struct(
            F.lit(back).alias("years_back"),
            F.count(F.when(known, value)).alias("n"),
            F.avg(F.when(known, value)).alias("mean"),
            F.count(F.when(known & recent, value)).alias("n_recent"),
            F.avg(F.when(known & recent, value)).alias("recent"),
            (F.avg(F.when(within, value)) if back else none).alias("actual"),
        )

    by_month = readings.groupBy(*STATION, F.month("dt").alias("month")).agg(
        F.array(*[year(back) for back in range(tested_years + 1)]).alias("years")
    )
    by_year = by_month.select(*STATION, "month", F.inline("years")).groupBy(*STATION, "years_back")
    return by_year.agg(
        F.sum("n").alias("n"),
        (F.sum(F.col("mean") * F.col("n")) / F.sum("n")).alias("overall"),
        F.coalesce(F.sum((F.col("recent") - F.col("mean")) * F.col("n_recent")) / F.nullif(F.sum("n_recent"), F.lit(0)), F.lit(0.0)).alias("drift"),
        F.collect_list(F.struct("month", "mean", "actual")).alias("months"),
    ).where(F.col("n") >= MIN_READINGS)


def share_errors(years: DataFrame) -> DataFrame:
    """(years_back, drift_share, mean_absolute_error, months) of every tested year and share."""
    tested = years.where("years_back > 0").select("years_back", "drift", F.inline("months"))
    tested = tested.where("actual IS NOT NULL AND mean IS NOT NULL")
    shares = F.explode(F.array(*map(F.lit, DRIFT_SHARES))).alias("drift_share")
    error = F.abs(F.col("mean") + F.col("drift_share") * F.col("drift") - F.col("actual"))
    return tested.select("*", shares).groupBy("years_back", "drift_share").agg(
        F.avg(error).alias("mean_absolute_error"), F.count(F.lit(1)).alias("months")
    )


def best_share(errors: DataFrame) -> float:
    """The share with the lowest error over all tested years; the plain mean without any."""
    total = F.sum(F.col("mean_absolute_error") * F.col("months")) / F.sum("months")
    best = errors.groupBy("drift_share").agg(total.alias("error")).orderBy("error", "drift_share").first()
    return best.drift_share if best else 0.0


def forecast_readings(readings: DataFrame, first_month: dt.date | str, report_dir: str | None = None) -> DataFrame:
    """Twelve forecasts from ``first_month`` on for each station with at least 24 earlier readings.

    Readings are current ones with a temperature; those from ``first_month`` on have no
    influence.  A calendar month that a station never reported takes the station's
    overall mean.  The errors of the tested years, the last twelve known months among
    them, are stored in the new folder ``report_dir``.
    """
    checkpoint_root(readings.sparkSession)
    years = station_years(readings.where(F.col("dt") < F.lit(as_date(first_month))), first_month).checkpoint()
    errors = store_table(share_errors(years), report_dir, "forecast-errors")
    share = best_share(errors)
    means = F.map_from_entries(F.transform("months", lambda m: F.struct(m["month"], m["mean"])))
    start = F.lit(as_date(first_month))
    coming = F.explode(F.transform(F.sequence(F.lit(0), F.lit(11)), lambda i: F.add_months(F.trunc(start, "month"), i)))
    ahead = years.where("years_back = 0").select(*STATION, "overall", "drift", means.alias("means"), coming.alias("dt"))
    usual = F.coalesce(F.try_element_at("means", F.month("dt")), "overall")
    return ahead.select(*STATION, "dt", (usual + F.lit(share) * F.col("drift")).alias("forecast"))


def forecast_station_temperature(
    spark: SparkSession, source_dir: str, first_month: dt.date | str = "2013-10-01", report_dir: str | None = None
) -> DataFrame:
    """Each station's expected temperature in the twelve months from ``first_month`` on."""
    return forecast_readings(valid_readings(spark, source_dir), first_month, report_dir)
