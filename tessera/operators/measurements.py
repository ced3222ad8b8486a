"""Measurement means by local calendar, pivots to a column per pollutant, city series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import calendar_parts, city_from_location, without_nan


def _discover_parameters(values: DataFrame) -> list[str]:
    """Sorted distinct ``parameter`` names of ``values``: the column names of a wide table."""
    return sorted(r[0] for r in values.select("parameter").distinct().collect())


def flatten_measurements(measurements: DataFrame) -> DataFrame:
    """Local time text, coordinates as two columns and the city from the location text."""
    return measurements.select(
        "location",
        "parameter",
        "value",
        F.col("date.local").alias("datetime"),
        F.col("coordinates.latitude").alias("gps_latitude"),
        F.col("coordinates.longitude").alias("gps_longitude"),
        city_from_location("location").alias("city"),
    )


def with_calendar(flat: DataFrame) -> DataFrame:
    """Add local wall-clock time and its calendar text parts."""
    return calendar_parts(flat, "datetime")


def _mean_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    kept = df
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    return kept.groupBy(*keys).agg(F.avg(without_nan("value")).alias("value"))


def monthly_mean(calendar: DataFrame) -> DataFrame:
    """Mean value per pollutant, local month and city; null keys dropped."""
    return _mean_by(calendar, ["parameter", "date_year_month", "city"])


def daily_mean(calendar: DataFrame) -> DataFrame:
    """Mean value per pollutant, local date and city; null keys dropped."""
    return _mean_by(calendar, ["parameter", "date", "city"])


def pivot_means(means: DataFrame, row_keys: Sequence[str], parameters: Sequence[str] | None = None) -> DataFrame:
    """A row per ``row_keys`` and a column per pollutant.

    Only non-null means take part, so a row or a pollutant with no value
    at all is left out, unless ``parameters`` fixes the columns. Without it
    the pollutant names are discovered (one small distinct query) and sorted.
    """
    present = means.where(F.col("value").isNotNull())
    if parameters is None:
        parameters = _discover_parameters(present)
    wanted = list(parameters)
    if not wanted:
        return present.select(*row_keys).where(F.lit(False))
    kept = present.where(F.col("parameter").isin(wanted))
    return kept.groupBy(*row_keys).pivot("parameter", wanted).agg(F.first("value"))


def wide_means(calendar: DataFrame, period: str, parameters: Sequence[str] | None = None) -> DataFrame:
    """Means per ``period`` and city with a column per pollutant, in one aggregation.

    Same result as the per-pollutant mean followed by :func:`pivot_means`,
    but each column is a conditional mean, so the rows are shuffled once
    (after partial aggregation) instead of twice.
    """
    kept = calendar.where(F.col("parameter").isNotNull() & F.col(period).isNotNull() & F.col("city").isNotNull())
    if parameters is None:
        parameters = _discover_parameters(kept.where(without_nan("value").isNotNull()))
    wanted = list(parameters)
    if not wanted:
        return kept.select(period, "city").where(F.lit(False))
    value = without_nan("value")
    # Rows without a value are dropped first, so no column has to be looked up by a name that may hold
    # dots or differ from another in case only.
    return kept.where(F.col("parameter").isin(wanted) & value.isNotNull()).groupBy(period, "city").agg(
        *[F.avg(F.when(F.col("parameter") == p, value)).alias(p) for p in wanted])


def monthly_pivot(monthly: DataFrame, parameters: Sequence[str] | None = None) -> DataFrame:
    return pivot_means(monthly, ["date_year_month", "city"], parameters)


def daily_pivot(daily: DataFrame, parameters: Sequence[str] | None = None) -> DataFrame:
    return pivot_means(daily, ["date", "city"], parameters)


def city_series(wide: DataFrame, city: str, parameter: str) -> DataFrame:
    """One city's daily values of ``parameter`` and of pm10, ordered by date."""
    names = wide.columns
    numbered = wide.toDF(*(f"c{i}" for i in range(len(names))))
    column = lambda name: F.col(f"c{names.index(name)}") if name in names else F.lit(None).cast("double")
    value, pm10 = column(parameter), column("pm10")
    return (
        numbered.where(column("city") == city)
        .select(column("date").alias("date"), value.cast("double").alias("value"), pm10.cast("double").alias("pm10"))
        .orderBy("date")
    )


def rank_cities(cities: DataFrame) -> DataFrame:
    """Rank each city list by count, largest first, ties by city name.

    A list is one response, bounded by the request's city limit, so ranking
    within it is a window over a small group.
    """
    w = Window.partitionBy("request_id").orderBy(F.desc("count"), F.asc("city"))
    return (
        cities.select("request_id", F.row_number().over(w).alias("rank"), "city", "count")
        .orderBy("request_id", "rank")
    )


def station_daily_mean(measurements: DataFrame, pollutants: Sequence[str]) -> DataFrame:
    """``(country_id, city, day, pollutant, station_mean)``: mean of the stations' values per UTC day.

    Repeated measurements count, values that are null or not a number don't.
    """
    rows = measurements.where(F.col("parameter").isin(*pollutants) & without_nan("value").isNotNull())
    return rows.groupBy(
        F.col("country").alias("country_id"), city_from_location("location").alias("city"),
        F.substring("date.utc", 1, 10).try_cast("date").alias("day"), F.col("parameter").alias("pollutant"),
    ).agg(F.avg("value").alias("station_mean"))
