"""Sensor jobs: snapshot discovery, archive parsing, raw-table reloads and hourly rollups.

One :class:`RegionConfig` carries country, city, dates, box and discovery
options to every stage, so discovery, the raw reload and the rollup always
agree on the region they work on.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import as_date, hour_bucket, sensor_key, utc_day
from tessera.operators import sensors as s
from tessera.operators import tables as t
from tessera.plans.common import log
from tessera.schemas import HOURLY_SCHEMA, RAW_SCHEMA
from tessera.session import checkpoint, job_dir, read_table, unique_table_name
from tessera.sources import archive
from tessera.sources.snapshot import flatten_snapshot as flatten
from tessera.sources.snapshot import read_sensor_snapshot as read_snapshot


@dataclasses.dataclass(frozen=True)
class RegionConfig:
    """The region, period and sensor selection of one load."""

    country_id: str = "PL"
    city: str = "Krakow"
    begin: dt.date = dt.date(2024, 1, 1)
    end: dt.date = dt.date(2024, 1, 2)
    lat_min: float = 50.0
    lat_max: float = 50.12
    lon_min: float = 19.8
    lon_max: float = 20.1
    value_type: str = "P1"
    positive_id: bool = True
    archive_base_url: str = archive.ARCHIVE_BASE_URL

    def __post_init__(self):
        object.__setattr__(self, "begin", as_date(self.begin))
        object.__setattr__(self, "end", as_date(self.end))

    @property
    def slice(self) -> t.Slice:
        return t.Slice(self.country_id, self.city, self.begin, self.end)


class NoFilesLoaded(RuntimeError):
    """No archive file of the load could be read, so nothing is written."""


class FetchFailed(RuntimeError):
    """An archive fetch failed with something other than a missing file; nothing is written."""


# Statuses a load may skip: the file does not exist for that sensor and day.
SKIPPABLE_STATUS = (404,)


def _refuse_failed_fetches(status: DataFrame) -> None:
    """Stop before writing when a wanted file failed for another reason than being missing."""
    bad = status.where(F.col("status").isNotNull() & (F.col("status") != 200)
                       & ~F.col("status").isin(*SKIPPABLE_STATUS))
    first = bad.select("url", "status", "error").limit(1).collect()
    if first:
        r = first[0]
        raise FetchFailed(f"archive fetch failed: {r['url']} status {r['status']} ({r['error']})")


@dataclasses.dataclass
class SensorTables:
    """Catalog names of the raw and hourly tables of a run and its work folder."""

    raw: str
    hourly: str
    folder: str


# ---------------------------------------------------------------- inputs

def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_snapshot(spark, f"{data_dir}/sensor_reports.parquet")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_files")


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_readings")


def prepare_tables(spark: SparkSession, data_dir: str, job: str, import_raw: bool = True,
                   folder: str | None = None) -> SensorTables:
    """Create a run's raw and hourly tables; the raw table starts as ``raw_readings``."""
    folder = folder or job_dir(spark, job)
    tables = SensorTables(unique_table_name("raw"), unique_table_name("hourly"), folder)
    t.ensure_table(spark, tables.raw, RAW_SCHEMA, f"{folder}/raw")
    t.ensure_table(spark, tables.hourly, HOURLY_SCHEMA, f"{folder}/hourly")
    if import_raw:
        t.import_rows(spark, _raw(spark, data_dir), tables.raw, RAW_SCHEMA, "timestamp")
    return tables


# ---------------------------------------------------------------- snapshot

def discover(reports: DataFrame, config: RegionConfig) -> DataFrame:
    """Archive keys of the outdoor sensors of the config's country and box."""
    typed = s.require_numbers(s.cast_numeric(flatten(reports)))
    boxed = s.filter_bbox(typed, config.lat_min, config.lat_max, config.lon_min, config.lon_max)
    chosen = s.filter_sensors(boxed, config.country_id, config.value_type, config.positive_id)
    return s.distinct_sensor_keys(chosen)


def read_sensor_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot against its declared nested schema, one row per report."""
    return _reports(spark, data_dir)


def flatten_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat row per entry of each snapshot report's value list."""
    return flatten(_reports(spark, data_dir))


def cast_numeric(spark: SparkSession, data_dir: str, strict: bool = True) -> DataFrame:
    """Snapshot coordinates and values read as numbers (strict: bad text fails)."""
    return s.cast_numeric(flatten(_reports(spark, data_dir)), strict=strict).select(
        "value_id", "report_id", "sensor_id", "latitude", "longitude", "value")


def filter_bbox(spark: SparkSession, data_dir: str, config: RegionConfig = RegionConfig()) -> DataFrame:
    """Typed snapshot entries inside the configured box, edges included."""
    return s.filter_bbox(s.require_numbers(cast_numeric(spark, data_dir)), config.lat_min, config.lat_max, config.lon_min, config.lon_max)


def filter_sensors(spark: SparkSession, data_dir: str, config: RegionConfig = RegionConfig()) -> DataFrame:
    """Snapshot entries of the country and value type from outdoor sensors without exact location."""
    return s.filter_sensors(flatten(_reports(spark, data_dir)), config.country_id, config.value_type,
                            config.positive_id).select(
        "report_id", "timestamp", "location_id", "latitude", "longitude", "country", "exact_location", "indoor",
        "sensor_id", "sensor_type_name", "value_id", "value", "value_type")


def distinct_sensor_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive key of every sensor of the snapshot, once."""
    return s.snapshot_sensor_keys(_reports(spark, data_dir))


def discover_sensors(spark: SparkSession, data_dir: str, config: RegionConfig = RegionConfig()) -> DataFrame:
    """Archive keys of the outdoor sensors of one country and box."""
    return discover(_reports(spark, data_dir), config)


def archive_manifest(spark: SparkSession, data_dir: str, config: RegionConfig = RegionConfig()) -> DataFrame:
    """Archive url of every discovered sensor for every day of the period."""
    keys = discover(_reports(spark, data_dir), config)
    return archive.archive_manifest(keys, config.begin, config.end, config.archive_base_url).select(
        "day", "sensor_key", "url")


# ---------------------------------------------------------------- archive files

def read_sensor_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded archive file parsed into readings, bound by header names."""
    return archive.read_sensor_archive(_files(spark, data_dir))


def failed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive urls whose latest fetch failed, with the error."""
    return archive.failed_fetches(_files(spark, data_dir))


def union_by_name(spark: SparkSession, data_dir: str,
                  columns: tuple[str, ...] = ("sensor_id", "timestamp", "P1", "P2", "temperature")) -> DataFrame:
    """Loaded files stacked by header name, shown for ``columns``."""
    return archive.union_by_name(_files(spark, data_dir), names=columns)


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive time text of every reading with its UTC instant."""
    readings = archive.read_sensor_archive(_files(spark, data_dir), keep_time_text=True)
    return readings.select("url", F.col("timestamp_text").alias("text"), F.col("timestamp").alias("ts"))


def tag_region(spark: SparkSession, data_dir: str, config: RegionConfig = RegionConfig()) -> DataFrame:
    """Parsed archive readings stamped with the configured country and city."""
    readings = archive.read_sensor_archive(_files(spark, data_dir))
    return s.tag_region(readings, config.country_id, config.city).select(
        "url", "sensor_id", "timestamp", "p1", "p2", "country_id", "city")


def conform_to_schema(spark: SparkSession, data_dir: str, config: RegionConfig = RegionConfig()) -> DataFrame:
    """Tagged archive readings shaped to the raw table's columns, order and types."""
    readings = archive.read_sensor_archive(_files(spark, data_dir))
    return s.conform_to_schema(s.tag_region(readings, config.country_id, config.city), RAW_SCHEMA)


# ---------------------------------------------------------------- raw table reads

def scan_slice(spark: SparkSession, data_dir: str, config: RegionConfig = RegionConfig(),
               end_mode: str = "day") -> DataFrame:
    """One country, city and date range of the raw readings."""
    sl = dataclasses.replace(config.slice, end_mode=end_mode)
    return t.scan_slice(_raw(spark, data_dir), sl)


def hour_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw reading's time floored to its UTC hour."""
    return _raw(spark, data_dir).select("sensor_id", "timestamp", hour_bucket("timestamp").alias("hour"))


def sensor_hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every numeric reading column per sensor and UTC hour."""
    means = s.sensor_hourly_mean(_raw(spark, data_dir))
    return means.select("sensor_id", "datetime", *s.MEAN_COLUMNS)


def city_hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means per country, city and sensor, shaped as hourly-table rows."""
    return s.city_hourly_mean(_raw(spark, data_dir))


def sensor_period_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the plain mean of its hourly P1 and P2 means."""
    per_sensor = s.sensor_period_mean(s.sensor_hourly_mean(_raw(spark, data_dir)))
    return per_sensor


def network_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One network-wide level: the plain mean of per-sensor means."""
    level = s.network_mean(s.sensor_period_mean(s.sensor_hourly_mean(_raw(spark, data_dir))))
    return level


# ---------------------------------------------------------------- archive loads

def _fetch_status(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Manifest rows with the latest fetch of their url (null columns when never fetched).

    The fetch log is first cut down to the manifest's urls (a small key set
    that adaptive execution broadcasts), so only those urls are aggregated.
    """
    wanted = files.join(manifest.select("url").distinct(), "url", "left_semi")
    return manifest.join(archive.latest_fetches(wanted), "url", "left")


def archive_readings(reports: DataFrame, files: DataFrame, config: RegionConfig, folder: str | None = None,
                     require_files: bool = True) -> DataFrame:
    """Readings of the config's archive files, tagged with its country and city.

    Files that are missing or failed are skipped and, given ``folder``,
    listed under ``<folder>/skipped``. Raises :class:`NoFilesLoaded` when
    ``require_files`` and no file loads.
    """
    keys = discover(reports, config)
    manifest = archive.archive_manifest(keys, config.begin, config.end, config.archive_base_url)
    status = checkpoint(_fetch_status(files, manifest))
    _refuse_failed_fetches(status)
    if folder is not None:
        status.where(~_loaded() | F.col("status").isNull()).select(
            "url", "status", _skip_reason().alias("error")).write.mode("overwrite").parquet(f"{folder}/skipped")
    loaded = status.where(_loaded())
    if require_files and loaded.limit(1).count() == 0:
        raise NoFilesLoaded(f"no archive file loaded for {config.country_id}/{config.city} "
                            f"{config.begin}..{config.end}")
    return s.tag_region(archive.parse_archive_files(loaded), config.country_id, config.city)


def load_raw(spark: SparkSession, readings: DataFrame, tables: SensorTables, config: RegionConfig) -> t.LoadReport:
    """Replace the config's slice of the raw table with archive readings."""
    report = t.replace_slice(spark, readings, tables.raw, RAW_SCHEMA, config.slice, f"{tables.folder}/raw_load")
    log.info("raw slice %s: %s", config.slice, report)
    return report


def _checked_readings(spark: SparkSession, data_dir: str, config: RegionConfig, folder: str) -> DataFrame:
    """The load's readings; raises before any table is created when no file loads or a fetch failed."""
    return archive_readings(_reports(spark, data_dir), _files(spark, data_dir), config, f"{folder}/raw_load")


def rollup(spark: SparkSession, raw: DataFrame, tables: SensorTables, slices: DataFrame) -> t.LoadReport:
    """Replace the slices of the hourly table with hourly means of the same raw slices."""
    dated = raw if "day" in raw.columns else t.with_day(raw, "timestamp")
    report = t.replace_slices(spark, s.city_hourly_mean(t.rows_in_slices(dated, slices)), tables.hourly, HOURLY_SCHEMA,
                              slices, f"{tables.folder}/rollup", time_col="datetime")
    log.info("hourly slices: %s", report)
    return report


def load_raw_archive(spark: SparkSession, data_dir: str, config: RegionConfig = RegionConfig()) -> DataFrame:
    """Reload one slice of the raw table from the archive; returns the raw table afterwards."""
    folder = job_dir(spark, "load_raw_archive")
    readings = _checked_readings(spark, data_dir, config, folder)
    tables = prepare_tables(spark, data_dir, "load_raw_archive", folder=folder)
    load_raw(spark, readings, tables, config)
    return t.table_rows(spark, tables.raw, RAW_SCHEMA)


def load_report(spark: SparkSession, data_dir: str, config: RegionConfig = RegionConfig()) -> DataFrame:
    """Reload one raw slice from the archive and return the report the reload wrote.

    One row: the slice, rows deleted from it, archive readings added to it,
    and readings rejected for lying outside it.
    """
    folder = job_dir(spark, "load_report")
    readings = _checked_readings(spark, data_dir, config, folder)
    tables = prepare_tables(spark, data_dir, "load_report", folder=folder)
    load_raw(spark, readings, tables, config)
    return spark.read.parquet(f"{folder}/raw_load/report").select("slices", "deleted", "added", "rejected")


def load_hourly(spark: SparkSession, data_dir: str, config: RegionConfig = RegionConfig()) -> DataFrame:
    """Roll one raw slice up to hourly means in a fresh hourly table; returns that table."""
    tables = prepare_tables(spark, data_dir, "load_hourly", import_raw=False)
    rollup(spark, _raw(spark, data_dir), tables, t.slice_table(spark, [config.slice]))
    return t.table_rows(spark, tables.hourly, HOURLY_SCHEMA)


def sensor_region_run(spark: SparkSession, data_dir: str, config: RegionConfig = RegionConfig()) -> DataFrame:
    """Discover, reload the raw slice, roll it up; returns the slice's hourly rows.

    A failed raw load (no file loads, or a fetch failed) raises before any
    table is created or written, so the rollup never runs on a half-loaded
    slice.
    """
    folder = job_dir(spark, "sensor_region_run")
    readings = _checked_readings(spark, data_dir, config, folder)
    tables = prepare_tables(spark, data_dir, "sensor_region_run", folder=folder)
    load_raw(spark, readings, tables, config)
    rollup(spark, spark.table(tables.raw), tables, t.slice_table(spark, [config.slice]))
    return t.scan_slice(t.table_rows(spark, tables.hourly, HOURLY_SCHEMA), config.slice, "datetime")


def delete_raw_slice(spark: SparkSession, data_dir: str, config: RegionConfig = RegionConfig()) -> DataFrame:
    """Remove one slice from the raw table; returns the table afterwards."""
    tables = prepare_tables(spark, data_dir, "delete_raw_slice")
    removed = t.delete_slice(spark, tables.raw, RAW_SCHEMA, config.slice)
    log.info("deleted %d rows of %s", removed, config.slice)
    return t.table_rows(spark, tables.raw, RAW_SCHEMA)


def load_counts(spark: SparkSession, data_dir: str, config: RegionConfig = RegionConfig()) -> DataFrame:
    """Rows a reload of the slice would delete, add and reject, without writing."""
    readings = archive_readings(_reports(spark, data_dir), _files(spark, data_dir), config, require_files=False)
    return t.load_counts(_raw(spark, data_dir), readings, config.slice)


def configured_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load areas of ``city_areas``, as :func:`area_sensor_keys` takes them."""
    return read_table(spark, data_dir, "city_areas").withColumnsRenamed({"country_id": "area_country", "city": "area_city"})


def area_sensor_keys(reports: DataFrame, area_df: DataFrame, value_type: str, positive_id: bool) -> DataFrame:
    """Archive keys of the outdoor sensors inside each configured area's box; one inside two boxes belongs to both."""
    typed = s.require_numbers(s.cast_numeric(flatten(reports)))
    chosen = typed.where((F.col("value_type") == value_type) & (F.col("exact_location") == 0)
                         & (F.col("indoor") == 0) & ((F.col("report_id") > 0) if positive_id else F.lit(True)))
    points = chosen.select("latitude", "longitude", "country", "sensor_type_name", "sensor_id").distinct()
    return s.in_area_boxes(points, area_df, "latitude", "longitude").where(F.col("country") == F.col("area_country")).select(
        "area_id", F.col("area_country").alias("country_id"), F.col("area_city").alias("city"),
        sensor_key("sensor_type_name", "sensor_id").alias("sensor_key"),
    ).distinct()


def _area_fetches(spark: SparkSession, data_dir: str, begin: str, end: str, value_type: str, positive_id: bool) -> tuple[DataFrame, DataFrame]:
    """Per-area keys and the latest fetch of every per-area archive url (checkpointed)."""
    reports, files = _reports(spark, data_dir), _files(spark, data_dir)
    keys = checkpoint(area_sensor_keys(reports, configured_areas(spark, data_dir), value_type, positive_id))
    manifest = archive.archive_manifest(keys, begin, end)
    return keys, checkpoint(_fetch_status(files, manifest))


def _loaded() -> Column:
    return (F.col("status") == 200) & F.col("body").isNotNull()


def _skip_reason() -> Column:
    return F.coalesce(F.col("error"), F.when(F.col("status").isNull(), F.lit("not fetched"))
                      .otherwise(F.lit("no body")))


def load_all_areas(spark: SparkSession, data_dir: str, begin: str = "2024-01-01", end: str = "2024-01-02",
                   value_type: str = "P1", positive_id: bool = True) -> DataFrame:
    """The region job for every configured area at once; returns the hourly table afterwards.

    Discovery, fetch selection, parsing and both table writes each run once
    for all areas. A sensor inside two boxes is loaded for both. Areas that
    load no file keep their raw slices as they were, which are rolled up like
    all others; they are listed under ``<folder>/areas_without_files``.
    """
    areas = read_table(spark, data_dir, "city_areas")
    folder = job_dir(spark, "load_all_areas")
    _, status = _area_fetches(spark, data_dir, begin, end, value_type, positive_id)
    _refuse_failed_fetches(status)
    tables = prepare_tables(spark, data_dir, "load_all_areas", folder=folder)
    folder = f"{tables.folder}/raw_load"
    status.where(~_loaded() | F.col("status").isNull()).select(
        "area_id", "url", "status", _skip_reason().alias("error")).write.mode("overwrite").parquet(f"{folder}/skipped")
    loaded = status.where(_loaded())
    areas.join(loaded, "area_id", "left_anti").select("area_id", "country_id", "city") \
        .write.mode("overwrite").parquet(f"{tables.folder}/areas_without_files")
    period = [F.lit(as_date(begin)).alias("begin"), F.lit(as_date(end)).alias("end")]
    readings = archive.parse_archive_files(loaded, keep=("country_id", "city"))
    t.replace_slices(spark, readings, tables.raw, RAW_SCHEMA,
                     loaded.select("country_id", "city", *period).distinct(), folder)
    rollup(spark, spark.table(tables.raw), tables, areas.select("country_id", "city", *period).distinct())
    return t.table_rows(spark, tables.hourly, HOURLY_SCHEMA)


def areas_without_files(spark: SparkSession, data_dir: str, begin: str = "2024-01-01", end: str = "2024-01-02",
                        value_type: str = "P1", positive_id: bool = True) -> DataFrame:
    """Configured areas whose discovered sensors have no loadable archive file in the period.

    Such areas would load nothing in a run over all areas; ``sensors`` is the
    number of sensors discovered in each (0 when the box holds none).
    """
    keys, status = _area_fetches(spark, data_dir, begin, end, value_type, positive_id)
    loaded = status.where(_loaded()).select("area_id").distinct()
    per_area = keys.groupBy("area_id").agg(F.countDistinct("sensor_key").alias("sensors"))
    return (
        read_table(spark, data_dir, "city_areas").select("area_id", "country_id", "city")
        .join(loaded, "area_id", "left_anti")
        .join(per_area, "area_id", "left")
        .select("area_id", "country_id", "city", F.coalesce("sensors", F.lit(0)).cast("bigint").alias("sensors"))
    )


def raw_table_gaps(spark: SparkSession, data_dir: str, value_type: str = "P1", positive_id: bool = True) -> DataFrame:
    """Days on which the raw table lacks hours of an area's sensors, with the archive file to load again.

    Every day from the table's first to its last reading is looked at; an
    empty table has none. The hours of a sensor's day are kept as bits of one
    number, so repeated readings change nothing and one shuffle counts them.
    """
    raw = _raw(spark, data_dir).where(F.col("timestamp").isNotNull())
    first, last = raw.agg(F.min(utc_day("timestamp")), F.max(utc_day("timestamp"))).first()
    keys = area_sensor_keys(_reports(spark, data_dir), configured_areas(spark, data_dir), value_type, positive_id).select(
        "country_id", "city", "sensor_key").distinct()
    if first is None:
        keys, first, last = keys.limit(0), dt.date(1970, 1, 1), dt.date(1970, 1, 1)
    hour = F.floor(F.pmod(F.unix_seconds("timestamp"), F.lit(86400)) / 3600).cast("int")
    covered = (raw.select("country_id", "city", "sensor_id", utc_day("timestamp").alias("day"), hour.alias("hour"))
               .groupBy("country_id", "city", "sensor_id", "day")
               .agg(F.bit_count(F.expr("bit_or(shiftleft(1, hour))")).alias("hours")))
    wanted = archive.archive_manifest(keys, first, last).withColumn(
        "sensor_id", F.regexp_extract("sensor_key", r"(-?\d+)$", 1).cast("int"))
    missing = (F.lit(24) - F.coalesce("hours", F.lit(0))).cast("int")
    return wanted.join(covered, ["country_id", "city", "sensor_id", "day"], "left").where(missing > 0).select(
        "country_id", "city", "sensor_key", "day", missing.alias("missing_hours"), "url")


def skipped_archive_files(spark: SparkSession, data_dir: str, config: RegionConfig = RegionConfig()) -> DataFrame:
    """Archive files a load of the config would skip: never fetched, or latest fetch failed.

    One row per discovered sensor and day whose file is not loadable, with
    the latest status and the error (``not fetched`` when no fetch exists).
    """
    keys = discover(_reports(spark, data_dir), config)
    manifest = archive.archive_manifest(keys, config.begin, config.end, config.archive_base_url)
    status = _fetch_status(_files(spark, data_dir), manifest)
    return status.where(~_loaded() | F.col("status").isNull()).select(
        "day", "sensor_key", "url", "status", _skip_reason().alias("error"))


def sensor_day_summary(spark: SparkSession, data_dir: str, day: str = "2024-01-10",
                       config: RegionConfig = RegionConfig(value_type="P2", positive_id=False)) -> DataFrame:
    """One day's network level: hourly means per sensor, per-sensor means, then their plain mean.

    Every line of the day's loaded files counts, whatever its own date.
    """
    day_config = dataclasses.replace(config, begin=as_date(day), end=as_date(day))
    readings = archive_readings(_reports(spark, data_dir), _files(spark, data_dir), day_config,
                                require_files=False)
    hourly = s.sensor_hourly_mean(readings, cols=("p1", "p2"))
    level = s.network_mean(s.sensor_period_mean(hourly)).select("p1", "p2")
    return level


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states in SQL what the job of the same name returns, over
# views named after the input tables. Tests compare the jobs with them.

_DECIMAL_SQL = r"'^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"

FLATTEN_SNAPSHOT_SQL = """
SELECT id AS report_id, sampling_rate, timestamp, location.id AS location_id, location.latitude AS latitude,
  location.longitude AS longitude, location.altitude AS altitude, location.country AS country,
  location.exact_location AS exact_location, location.indoor AS indoor, sensor.id AS sensor_id, sensor.pin AS pin,
  sensor.sensor_type.name AS sensor_type_name, sensor.sensor_type.manufacturer AS sensor_type_manufacturer,
  v.id AS value_id, v.value AS value, v.value_type AS value_type
FROM (SELECT *, unnest(sensordatavalues) AS v FROM sensor_reports)"""


def _number_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN NULL WHEN regexp_matches({c}, {_DECIMAL_SQL}) THEN CAST(trim({c}) AS DOUBLE) " \
           f"ELSE error('not a number: ' || {c}) END"


CAST_NUMERIC_SQL = f"""
SELECT value_id, report_id, sensor_id, {_number_sql('latitude')} AS latitude, {_number_sql('longitude')} AS longitude,
       {_number_sql('value')} AS value
FROM ({FLATTEN_SNAPSHOT_SQL})"""
FILTER_BBOX_SQL = f"SELECT * FROM ({CAST_NUMERIC_SQL}) WHERE latitude BETWEEN 50 AND 50.12 AND longitude BETWEEN 19.8 AND 20.1"
FILTER_SENSORS_SQL = f"""
SELECT report_id, timestamp, location_id, latitude, longitude, country, exact_location, indoor, sensor_id,
       sensor_type_name, value_id, value, value_type
FROM ({FLATTEN_SNAPSHOT_SQL})
WHERE country = 'PL' AND value_type = 'P1' AND exact_location = 0 AND indoor = 0 AND report_id > 0"""
_KEY_SQL = "coalesce(lower({t}), 'none') || '_sensor_' || CAST({i} AS VARCHAR)"
DISTINCT_SENSOR_KEYS_SQL = (f"SELECT DISTINCT {_KEY_SQL.format(t='sensor.sensor_type.name', i='sensor.id')} "
                            "AS sensor_key FROM sensor_reports")


def _discover_sql(value_type: str, positive: bool, country: str = "'PL'", box: str = "50 AND 50.12",
                  lon_box: str = "19.8 AND 20.1") -> str:
    ids = "AND report_id > 0" if positive else ""
    return f"""
SELECT DISTINCT {_KEY_SQL.format(t='sensor_type_name', i='sensor_id')} AS sensor_key FROM (
  SELECT *, {_number_sql('latitude')} AS lat_n, {_number_sql('longitude')} AS lon_n FROM ({FLATTEN_SNAPSHOT_SQL}))
WHERE country = {country} AND value_type = '{value_type}' AND exact_location = 0 AND indoor = 0 {ids}
  AND lat_n BETWEEN {box} AND lon_n BETWEEN {lon_box}"""


DISCOVER_SENSORS_SQL = _discover_sql("P1", True)


def _manifest_sql(keys: str, begin: str, end: str) -> str:
    return f"""
SELECT CAST(d AS DATE) AS day, sensor_key,
  'https://archive.airdata.example/' || strftime(d, '%Y-%m-%d') || '/' || strftime(d, '%Y-%m-%d') || '_'
  || sensor_key || '.csv' AS url
FROM ({keys}) k, unnest(generate_series(DATE '{begin}', DATE '{end}', INTERVAL 1 DAY)) AS g(d)"""


ARCHIVE_MANIFEST_SQL = _manifest_sql(DISCOVER_SENSORS_SQL, "2024-01-01", "2024-01-02")
_LATEST_SQL = ("SELECT * FROM archive_files QUALIFY row_number() OVER "
               "(PARTITION BY url ORDER BY fetched_at DESC, file_id DESC) = 1")
FAILED_FETCHES_SQL = f"SELECT url, status, error, fetched_at FROM ({_LATEST_SQL}) WHERE error IS NOT NULL"


def _field_sql(name: str) -> str:
    return f"nullif(fields[list_position(header, '{name}')], '')"


def _lines_sql(files: str, keep: str = "") -> str:
    return f"""
SELECT url{keep}, header, string_split(line, ';') AS fields FROM (
  SELECT url{keep}, string_split(lines[1], ';') AS header, unnest(lines[2:]) AS line FROM (
    SELECT url{keep}, string_split_regex(body, '\\r?\\n') AS lines FROM ({files}) WHERE status = 200 AND body IS NOT NULL))
WHERE line <> ''"""


def archive_readings_sql(files: str, keep: str = "") -> str:
    return f"""
SELECT url{keep}, CAST({_field_sql('sensor_id')} AS INTEGER) AS sensor_id, {_field_sql('sensor_type')} AS sensor_type,
  CAST({_field_sql('location')} AS INTEGER) AS location, CAST({_field_sql('lat')} AS DOUBLE) AS lat,
  CAST({_field_sql('lon')} AS DOUBLE) AS lon, {_field_sql('timestamp')} AS timestamp_text,
  strptime({_field_sql('timestamp')} || '+00:00', '%Y-%m-%dT%H:%M:%S%z') AS timestamp,
  CAST({_field_sql('P1')} AS DOUBLE) AS p1, CAST({_field_sql('P2')} AS DOUBLE) AS p2
FROM ({_lines_sql(files, keep)})"""


_ARCHIVE_READINGS_SQL = archive_readings_sql(_LATEST_SQL)
READ_SENSOR_ARCHIVE_SQL = (f"SELECT url, sensor_id, sensor_type, location, lat, lon, timestamp, p1, p2 "
                           f"FROM ({_ARCHIVE_READINGS_SQL})")
PARSE_TIMESTAMP_SQL = f"SELECT url, timestamp_text AS text, timestamp AS ts FROM ({_ARCHIVE_READINGS_SQL})"
UNION_BY_NAME_SQL = f"""
SELECT url, {_field_sql('sensor_id')} AS sensor_id, {_field_sql('timestamp')} AS timestamp, {_field_sql('P1')} AS P1,
  {_field_sql('P2')} AS P2, {_field_sql('temperature')} AS temperature
FROM ({_lines_sql(_LATEST_SQL)})"""
TAG_REGION_SQL = (f"SELECT url, sensor_id, timestamp, p1, p2, 'PL' AS country_id, 'Krakow' AS city "
                  f"FROM ({_ARCHIVE_READINGS_SQL})")
RAW_COLUMNS_SQL = ("country_id, city, sensor_id, sensor_type, location, CAST(lat AS FLOAT) AS lat, "
                    "CAST(lon AS FLOAT) AS lon, timestamp, CAST(p1 AS FLOAT) AS p1, CAST(p2 AS FLOAT) AS p2")
CONFORM_TO_SCHEMA_SQL = (f"SELECT {RAW_COLUMNS_SQL} FROM (SELECT *, 'PL' AS country_id, 'Krakow' AS city "
                         f"FROM ({_ARCHIVE_READINGS_SQL}))")

_SLICE_SQL = ("country_id = 'PL' AND city = 'Krakow' AND timestamp >= TIMESTAMPTZ '2024-01-01 00:00:00+00' "
              "AND timestamp < TIMESTAMPTZ '2024-01-03 00:00:00+00'")
SCAN_SLICE_SQL = f"SELECT * FROM raw_readings WHERE {_SLICE_SQL}"
HOUR_BUCKET_SQL = "SELECT sensor_id, timestamp, date_trunc('hour', timestamp) AS hour FROM raw_readings"


def _clean(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE CAST({c} AS DOUBLE) END"


def _hourly_sql(source: str, keys: str) -> str:
    return f"""
SELECT {keys}, date_trunc('hour', timestamp) AS datetime, avg(CAST(location AS DOUBLE)) AS location,
  avg({_clean('lat')}) AS lat, avg({_clean('lon')}) AS lon, avg({_clean('p1')}) AS p1, avg({_clean('p2')}) AS p2
FROM ({source}) GROUP BY ALL"""


def city_hourly_sql(source: str) -> str:
    return f"""
SELECT country_id, city, datetime, sensor_id, CAST(trunc(location) AS INTEGER) AS location, CAST(lat AS FLOAT) AS lat,
  CAST(lon AS FLOAT) AS lon, CAST(p1 AS FLOAT) AS p1, CAST(p2 AS FLOAT) AS p2
FROM ({_hourly_sql(source, 'country_id, city, sensor_id')})"""


SENSOR_HOURLY_MEAN_SQL = f"""
SELECT sensor_id, datetime, location, lat,
  lon, p1, p2
FROM ({_hourly_sql('SELECT * FROM raw_readings', 'sensor_id')})"""
CITY_HOURLY_MEAN_SQL = city_hourly_sql("SELECT * FROM raw_readings")
_PERIOD_SQL = f"""
SELECT sensor_id, count(*) AS hours, avg(p1) AS p1, avg(p2) AS p2
FROM ({_hourly_sql('SELECT * FROM raw_readings', 'sensor_id')}) GROUP BY sensor_id"""
SENSOR_PERIOD_MEAN_SQL = (f"SELECT sensor_id, hours, p1, p2 "
                          f"FROM ({_PERIOD_SQL})")
NETWORK_MEAN_SQL = (f"SELECT count(*) AS sensors, avg(p1) AS p1, avg(p2) AS p2 "
                    f"FROM ({_PERIOD_SQL})")


def _loaded_sql(keys: str, begin: str, end: str, country: str, city: str) -> str:
    """Readings of the latest fetch of each manifest url, tagged with the region."""
    files = f"SELECT f.* FROM ({_LATEST_SQL}) f WHERE url IN (SELECT url FROM ({_manifest_sql(keys, begin, end)}))"
    return f"SELECT *, '{country}' AS country_id, '{city}' AS city FROM ({archive_readings_sql(files)})"


_LOADED_SQL = _loaded_sql(DISCOVER_SENSORS_SQL, "2024-01-01", "2024-01-02", "PL", "Krakow")
LOAD_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM raw_readings WHERE {_SLICE_SQL}) AS deleted,
       (SELECT count(*) FROM ({_LOADED_SQL}) WHERE {_SLICE_SQL}) AS added,
       (SELECT count(*) FROM ({_LOADED_SQL}) WHERE NOT ({_SLICE_SQL})) AS rejected"""
DELETE_RAW_SLICE_SQL = f"SELECT * FROM raw_readings WHERE NOT ({_SLICE_SQL})"
LOAD_RAW_ARCHIVE_SQL = f"""
SELECT * FROM raw_readings WHERE NOT ({_SLICE_SQL})
UNION ALL
SELECT {RAW_COLUMNS_SQL} FROM ({_LOADED_SQL}) WHERE {_SLICE_SQL}"""
LOAD_HOURLY_SQL = city_hourly_sql(SCAN_SLICE_SQL)
SENSOR_REGION_RUN_SQL = city_hourly_sql(f"SELECT {RAW_COLUMNS_SQL} FROM ({_LOADED_SQL}) WHERE {_SLICE_SQL}")
_DAY_LOADED_SQL = _loaded_sql(_discover_sql("P2", False), "2024-01-10", "2024-01-10", "PL", "Krakow")
SENSOR_DAY_SUMMARY_SQL = f"""
SELECT avg(p1) AS p1, avg(p2) AS p2 FROM (
  SELECT sensor_id, avg(p1) AS p1, avg(p2) AS p2 FROM ({_hourly_sql(_DAY_LOADED_SQL, 'sensor_id')})
  GROUP BY sensor_id)"""

# Keys of the sensors in each area's box, as the first part of a longer statement.
AREA_KEYS_SQL = f"""
WITH entries AS (SELECT *, {_number_sql('latitude')} AS lat_n, {_number_sql('longitude')} AS lon_n
                 FROM ({FLATTEN_SNAPSHOT_SQL})),
keys AS (
  SELECT DISTINCT a.area_id, a.country_id, a.city, {_KEY_SQL.format(t='e.sensor_type_name', i='e.sensor_id')} AS sensor_key
  FROM entries e JOIN city_areas a ON e.country = a.country_id AND e.lat_n BETWEEN a.lat_min AND a.lat_max
    AND e.lon_n BETWEEN a.lon_min AND a.lon_max
  WHERE e.value_type = 'P1' AND e.exact_location = 0 AND e.indoor = 0 AND e.report_id > 0)"""
_AREA_CTES_SQL = f"""{AREA_KEYS_SQL},
manifest AS (
  SELECT k.area_id, k.country_id, k.city, 'https://archive.airdata.example/' || strftime(d, '%Y-%m-%d') || '/'
    || strftime(d, '%Y-%m-%d') || '_' || k.sensor_key || '.csv' AS url
  FROM keys k, unnest(generate_series(DATE '2024-01-01', DATE '2024-01-02', INTERVAL 1 DAY)) AS g(d)),
fetched AS (
  SELECT m.area_id, m.country_id, m.city, f.url, f.status, f.body FROM manifest m JOIN ({_LATEST_SQL}) f
  ON f.url = m.url WHERE f.status = 200 AND f.body IS NOT NULL),
loaded AS (SELECT DISTINCT country_id, city FROM fetched)"""
_ALL_AREAS_SQL = f"""
{_AREA_CTES_SQL},
readings AS ({archive_readings_sql('SELECT * FROM fetched', ', country_id, city')}),
raw_after AS (
  SELECT * FROM raw_readings r WHERE NOT (r.timestamp >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    AND r.timestamp < TIMESTAMPTZ '2024-01-03 00:00:00+00'
    AND EXISTS (SELECT 1 FROM loaded l WHERE l.country_id = r.country_id AND l.city = r.city))
  UNION ALL
  SELECT {RAW_COLUMNS_SQL} FROM readings r WHERE r.timestamp >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    AND r.timestamp < TIMESTAMPTZ '2024-01-03 00:00:00+00')
SELECT * FROM raw_after r WHERE r.timestamp >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND r.timestamp < TIMESTAMPTZ '2024-01-03 00:00:00+00'
  AND EXISTS (SELECT 1 FROM city_areas l WHERE l.country_id = r.country_id AND l.city = r.city)"""
LOAD_ALL_AREAS_SQL = city_hourly_sql(_ALL_AREAS_SQL)
AREAS_WITHOUT_FILES_SQL = f"""
{_AREA_CTES_SQL}
SELECT a.area_id, a.country_id, a.city, CAST(count(DISTINCT k.sensor_key) AS BIGINT) AS sensors
FROM city_areas a LEFT JOIN keys k ON k.area_id = a.area_id
WHERE a.area_id NOT IN (SELECT area_id FROM fetched)
GROUP BY a.area_id, a.country_id, a.city"""
SKIPPED_ARCHIVE_FILES_SQL = f"""
SELECT m.day, m.sensor_key, m.url, f.status,
  coalesce(f.error, CASE WHEN f.url IS NULL THEN 'not fetched' ELSE 'no body' END) AS error
FROM ({ARCHIVE_MANIFEST_SQL}) m LEFT JOIN ({_LATEST_SQL}) f ON f.url = m.url
WHERE f.url IS NULL OR NOT (f.status = 200 AND f.body IS NOT NULL)"""
LOAD_REPORT_SQL = f"""
SELECT 'PL/Krakow 2024-01-01..2024-01-02' AS slices, deleted, added, rejected FROM ({LOAD_COUNTS_SQL})"""
RAW_TABLE_GAPS_SQL = f"""
{_AREA_CTES_SQL},
ends AS (SELECT CAST(min(timestamp) AS DATE) AS first, CAST(max(timestamp) AS DATE) AS last FROM raw_readings),
days AS (SELECT CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM ends),
wanted AS (SELECT DISTINCT country_id, city, sensor_key, day,
             CAST(regexp_extract(sensor_key, '-?[0-9]+$') AS INTEGER) AS sensor_id FROM keys CROSS JOIN days),
hours AS (SELECT country_id, city, sensor_id, CAST(timestamp AS DATE) AS day, count(DISTINCT date_trunc('hour', timestamp)) AS n
          FROM raw_readings GROUP BY country_id, city, sensor_id, CAST(timestamp AS DATE))
SELECT w.country_id, w.city, w.sensor_key, w.day, CAST(24 - coalesce(h.n, 0) AS INTEGER) AS missing_hours,
  'https://archive.airdata.example/' || strftime(w.day, '%Y-%m-%d') || '/' || strftime(w.day, '%Y-%m-%d') || '_'
  || w.sensor_key || '.csv' AS url
FROM wanted w LEFT JOIN hours h ON h.country_id = w.country_id AND h.city = w.city AND h.sensor_id = w.sensor_id AND h.day = w.day
WHERE coalesce(h.n, 0) < 24"""
