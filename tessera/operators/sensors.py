"""Sensor selection and sensor means.

Means skip nulls and NaN, and means of means stay unweighted: an hour with
many readings weighs as much as an hour with few, and so do sensors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import hour_bucket, sensor_key, strict_number, utc_day, without_nan

DEFAULT_BOX = (50.0, 50.12, 19.8, 20.1)


def cast_numeric(entries: DataFrame, cols: Sequence[str] = ("latitude", "longitude", "value"),
                 strict: bool = True) -> DataFrame:
    """Read decimal text columns as DOUBLE; other text fails the job (or is null when lenient)."""
    return entries.withColumns({c: strict_number(c, strict) for c in cols})


def require_numbers(df: DataFrame, cols: Sequence[str] = ("latitude", "longitude", "value")) -> DataFrame:
    """``df`` itself, once every value of ``cols`` has been read as a number.

    Filters run before strict casts where the optimizer sees fit, so bad text
    in rows that a later step drops would pass unnoticed. One aggregation over
    all rows reads every value first; text that is not a number fails it.
    """
    df.agg(*[F.max(c) for c in cols]).collect()
    return df


def filter_bbox(df: DataFrame, lat_min: float, lat_max: float, lon_min: float, lon_max: float,
                lat_col: str = "latitude", lon_col: str = "longitude") -> DataFrame:
    """Points inside the box, all four edges included; a null coordinate is outside."""
    return df.where(F.col(lat_col).between(lat_min, lat_max) & F.col(lon_col).between(lon_min, lon_max))


def filter_sensors(entries: DataFrame, country: str, value_type: str, positive_id: bool = True) -> DataFrame:
    """Entries of one country and value type from outdoor sensors without exact location."""
    cond = (
        (F.col("country") == country)
        & (F.col("value_type") == value_type)
        & (F.col("exact_location") == 0)
        & (F.col("indoor") == 0)
    )
    if positive_id:
        cond = cond & (F.col("report_id") > 0)
    return entries.where(cond)


def distinct_sensor_keys(df: DataFrame, type_col: str = "sensor_type_name", id_col: str = "sensor_id") -> DataFrame:
    """Each sensor once, by its archive key."""
    return df.select(sensor_key(type_col, id_col).alias("sensor_key")).distinct()


def snapshot_sensor_keys(reports: DataFrame) -> DataFrame:
    """Archive keys of every sensor of a snapshot, unfiltered."""
    return distinct_sensor_keys(reports, "sensor.sensor_type.name", "sensor.id")


def tag_region(readings: DataFrame, country: str, city: str) -> DataFrame:
    """Stamp readings with the load's country and city."""
    return readings.withColumns({"country_id": F.lit(country), "city": F.lit(city)})


# Side of the smallest grid cells, in degrees. Each larger size doubles it; 16 sizes span the world.
SMALLEST_CELL = 1 / 64


def _cell(value: Column, size: Column) -> Column:
    """The index of a coordinate's cell at a size, as a power of two of the smallest."""
    return F.floor(value / (F.lit(SMALLEST_CELL) * F.pow(F.lit(2.0), size))).cast("int")


def area_cells(areas: DataFrame) -> DataFrame:
    """Each area once for each grid cell its box touches, at the smallest cell size no side of the box exceeds.

    So a box has at most four cells, whether it spans a street or the world.
    """
    side = F.greatest(F.col("lat_max") - F.col("lat_min"), F.col("lon_max") - F.col("lon_min"), F.lit(SMALLEST_CELL))
    sized = areas.where("lat_min <= lat_max and lon_min <= lon_max").withColumn(
        "cell_size", F.ceil(F.log2(side / SMALLEST_CELL)).cast("int"))
    cells = lambda low, high: F.explode(F.sequence(_cell(F.col(low), F.col("cell_size")), _cell(F.col(high), F.col("cell_size"))))
    return sized.withColumn("cell_lat", cells("lat_min", "lat_max")).withColumn("cell_lon", cells("lon_min", "lon_max"))


def in_area_boxes(points: DataFrame, areas: DataFrame, lat: str, lon: str) -> DataFrame:
    """Each point with each area whose box holds it, all edges included.

    An equi-join on grid cells, followed by the exact test: the work grows
    with points times matching areas, not with points times all areas. Points
    have a cell for each size that some area uses, 16 at most.
    """
    cells = area_cells(areas)
    sizes = sorted(row["cell_size"] for row in cells.select("cell_size").distinct().collect()) or [0]
    placed = points.withColumn("cell_size", F.explode(F.array(*map(F.lit, sizes)))).withColumns(
        {"cell_lat": _cell(F.col(lat), F.col("cell_size")), "cell_lon": _cell(F.col(lon), F.col("cell_size"))})
    key = ["cell_size", "cell_lat", "cell_lon"]
    return placed.join(cells, key).where(F.col(lat).between(F.col("lat_min"), F.col("lat_max"))
                                         & F.col(lon).between(F.col("lon_min"), F.col("lon_max"))).drop(*key)


def first_area_by_box(points: DataFrame, areas: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """``points`` with ``country_id`` and ``city`` of the first area (by ``area_id``) whose box holds them.

    The lookup runs once per distinct coordinate pair (sensors sit still, so
    there are few); the result is joined back on the coordinates. Points in no
    box, or with a null coordinate, get nulls.
    """
    coords = points.select(F.col(lat).alias("_lat"), F.col(lon).alias("_lon")).dropna().distinct()
    boxes = areas.select("area_id", "country_id", "city", "lat_min", "lat_max", "lon_min", "lon_max")
    first = (
        in_area_boxes(coords, boxes, "_lat", "_lon")
        .groupBy("_lat", "_lon")
        .agg(F.min_by(F.struct("country_id", "city"), F.col("area_id")).alias("_area"))
        .select(F.col("_lat").alias(lat), F.col("_lon").alias(lon), "_area")
    )
    return points.join(first, [lat, lon], "left").withColumns(
        {"country_id": F.col("_area.country_id"), "city": F.col("_area.city")}).drop("_area")


def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Keep the schema's columns in its order and types, binding names without regard to case."""
    lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = lower.get(field.name.lower())
        value = F.col(src) if src is not None else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


MEAN_COLUMNS = ("location", "lat", "lon", "p1", "p2")


def _means(cols: Sequence[str]) -> list[Column]:
    return [F.avg(without_nan(c)).alias(c) for c in cols]


def sensor_hourly_mean(raw: DataFrame, keys: Sequence[str] = ("sensor_id",),
                       cols: Sequence[str] = MEAN_COLUMNS) -> DataFrame:
    """Mean of each numeric reading column per key and UTC hour, as DOUBLE.

    Rows with a null key are dropped. Partial aggregation runs before the
    shuffle, so a hot sensor only contributes one row per hour per task.
    """
    grouped = raw.where(F.col("timestamp").isNotNull())
    for k in keys:
        grouped = grouped.where(F.col(k).isNotNull())
    return grouped.groupBy(*keys, hour_bucket("timestamp").alias("datetime")).agg(*_means(cols))


def city_hourly_mean(raw: DataFrame) -> DataFrame:
    """Hourly means per country, city and sensor, shaped as hourly-table rows."""
    means = sensor_hourly_mean(raw, keys=("country_id", "city", "sensor_id"))
    return means.select(
        "country_id", "city", "datetime", "sensor_id",
        F.col("location").cast("int").alias("location"),
        *[F.col(c).cast("float").alias(c) for c in ("lat", "lon", "p1", "p2")],
    )


def sensor_period_mean(hourly: DataFrame) -> DataFrame:
    """Per sensor: the number of hourly rows and the plain means of its hourly p1 and p2."""
    return hourly.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg(without_nan("p1")).alias("p1"),
        F.avg(without_nan("p2")).alias("p2"),
    )


def network_mean(per_sensor: DataFrame) -> DataFrame:
    """One row: the number of sensors and the plain means of the per-sensor means."""
    return per_sensor.agg(
        F.count(F.lit(1)).alias("sensors"),
        F.avg("p1").alias("p1"),
        F.avg("p2").alias("p2"),
    )


def network_daily_mean(raw: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``(country_id, city, day, pollutant, sensor_mean, sensors)`` for each pollutant of ``columns`` and its reading column.

    The plain mean over sensors of the plain means of their hours; ``sensors``
    counts those with a value. Days without any have no row.
    """
    place, values = ("country_id", "city"), list(columns.values())
    hourly = sensor_hourly_mean(raw, (*place, "sensor_id"), values)
    per_sensor = hourly.groupBy(*place, utc_day("datetime").alias("day"), "sensor_id").agg(*[F.avg(c).alias(c) for c in values])
    levels = per_sensor.groupBy(*place, "day").agg(*[F.struct(
        F.lit(name).alias("pollutant"), F.avg(c).alias("sensor_mean"), F.count(c).alias("sensors")).alias(name)
        for name, c in columns.items()])
    return levels.select(*place, "day", F.inline(F.array(*columns))).where(F.col("sensors") > 0)
