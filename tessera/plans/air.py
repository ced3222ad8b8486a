"""Jobs over air-quality API responses: parsing, calendar means, pivots and city series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import functions as fn
from tessera.operators import measurements as m
from tessera.operators import sensors
from tessera.session import read_table
from tessera.sources import api

MEASUREMENTS_API = "https://api.airquality.example/v2/measurements"
# Pollutants of the all-cities report, in report order.
REPORT_PARAMETERS = ("pm10", "pm25", "no2", "o3", "so2", "co")

# The reading column in which sensors report each station pollutant.
SENSOR_COLUMNS = {"pm10": "p1", "pm25": "p2"}


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def read_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per city of each successful city-list response."""
    return api.read_cities(_responses(spark, data_dir))


def rank_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city list ranked by measurement count, largest first."""
    return m.rank_cities(api.read_cities(_responses(spark, data_dir)))


def read_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested row per measurement result."""
    return api.read_measurements(_responses(spark, data_dir))


def flatten_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements with local time text, coordinates and city as flat columns."""
    return m.flatten_measurements(api.read_measurements(_responses(spark, data_dir)))


def _calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.with_calendar(m.flatten_measurements(api.read_measurements(_responses(spark, data_dir))))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measurement with its local wall-clock time and calendar text parts."""
    return _calendar(spark, data_dir).select(
        "city", "parameter", "value", "local_time", "date", "date_year", "date_month", "date_day", "date_year_month")


def city_from_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city of each distinct measurement location text."""
    locations = api.read_measurements(_responses(spark, data_dir)).select("location").distinct()
    return locations.select("location", fn.city_from_location("location").alias("city"))


def parse_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct local time text read as wall-clock time."""
    texts = api.read_measurements(_responses(spark, data_dir)).select(F.col("date.local").alias("text")).distinct()
    return texts.select("text", fn.parse_local_time("text").alias("local_time"))


def monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean value per pollutant, local month and city."""
    return m.monthly_mean(_calendar(spark, data_dir))


def daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean value per pollutant, local date and city."""
    return m.daily_mean(_calendar(spark, data_dir))


def monthly_pivot(spark: SparkSession, data_dir: str, parameters: Sequence[str] | None = None) -> DataFrame:
    """Monthly means as a wide table: a row per month and city, a column per pollutant."""
    return m.wide_means(_calendar(spark, data_dir), "date_year_month", parameters)


def daily_pivot(spark: SparkSession, data_dir: str, parameters: Sequence[str] | None = None) -> DataFrame:
    """Daily means as a wide table: a row per local date and city, a column per pollutant."""
    return m.wide_means(_calendar(spark, data_dir), "date", parameters)


def all_cities_daily_report(spark: SparkSession, data_dir: str,
                            parameters: Sequence[str] = REPORT_PARAMETERS) -> DataFrame:
    """Daily means of the report pollutants for every city, every column present."""
    return daily_pivot(spark, data_dir, list(parameters))


def city_series(spark: SparkSession, data_dir: str, city: str = "Warszawa", parameter: str = "no2") -> DataFrame:
    """One city's daily values of a pollutant and of pm10, ordered by date."""
    wide = m.wide_means(_calendar(spark, data_dir), "date")
    return m.city_series(wide, city, parameter).orderBy("date")


def city_air_report(spark: SparkSession, data_dir: str, city: str = "Krakow", parameter: str = "pm25") -> DataFrame:
    """From measurement responses, one city's daily series of a pollutant and of pm10."""
    return city_series(spark, data_dir, city, parameter)


def read_city_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station feeds: whether each parsed, its status and its AQI."""
    return api.read_city_feed(_responses(spark, data_dir))


def failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses without a usable body, to be requested again."""
    return api.failed_requests(_responses(spark, data_dir))


def sensors_vs_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily dust levels of the sensor network beside those of the official stations, per city."""
    stations = m.station_daily_mean(api.read_measurements(_responses(spark, data_dir)), tuple(SENSOR_COLUMNS))
    network = sensors.network_daily_mean(read_table(spark, data_dir, "raw_readings"), SENSOR_COLUMNS)
    return stations.join(network, ["country_id", "city", "day", "pollutant"]).select(
        "country_id", "city", "day", "pollutant", "station_mean", "sensor_mean", "sensors")


def request_url(spark: SparkSession, data_dir: str, begin: str = "2024-01-01", end: str = "2024-02-29",
                step_days: int = 7, limit: int = 100_000) -> DataFrame:
    """A measurement request per configured area and week of the period, without paging."""
    areas = read_table(spark, data_dir, "city_areas")
    weeks = areas.select("country_id", "city", F.explode(fn.day_sequence(begin, end, step_days)).alias("date_from"))
    weeks = weeks.withColumn("date_to", F.date_add("date_from", step_days))
    url = fn.request_url(MEASUREMENTS_API, [
        ("country", F.col("country_id")),
        ("city", F.col("city")),
        ("date_from", F.date_format("date_from", "yyyy-MM-dd")),
        ("date_to", F.date_format("date_to", "yyyy-MM-dd")),
        ("limit", F.lit(limit)),
    ])
    return weeks.select("country_id", "city", "date_from", "date_to", url.alias("url"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states in SQL what the job of the same name returns, over
# views named after the input tables. Tests compare the jobs with them.

_CITY_RESULTS_TYPE = '{"results": [{"country": "VARCHAR", "city": "VARCHAR", "count": "BIGINT", "locations": "BIGINT"}]}'
_MEASUREMENT_RESULTS_TYPE = (
    '{"results": [{"locationId": "BIGINT", "location": "VARCHAR", "parameter": "VARCHAR", "value": "DOUBLE", '
    '"date": {"utc": "VARCHAR", "local": "VARCHAR"}, "unit": "VARCHAR", '
    '"coordinates": {"latitude": "DOUBLE", "longitude": "DOUBLE"}, "country": "VARCHAR"}]}')

READ_CITIES_SQL = f"""
SELECT request_id, r.country, r.city, r.count, r.locations FROM (
  SELECT request_id, unnest(json_transform(body, '{_CITY_RESULTS_TYPE}').results) AS r
  FROM api_responses WHERE endpoint = 'cities' AND status = 200)"""
RANK_CITIES_SQL = f"""
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY count DESC, city) AS INTEGER) AS rank,
       city, count
FROM ({READ_CITIES_SQL}) ORDER BY request_id, rank"""
_MEASUREMENTS_SQL = f"""
SELECT request_id, unnest(json_transform(body, '{_MEASUREMENT_RESULTS_TYPE}').results) AS m
FROM api_responses WHERE endpoint = 'measurements' AND status = 200"""
FLATTEN_MEASUREMENTS_SQL = f"""
SELECT m.location, m.parameter, m.value, m.date.local AS datetime, m.coordinates.latitude AS gps_latitude,
       m.coordinates.longitude AS gps_longitude, split_part(m.location, ',', 1) AS city
FROM ({_MEASUREMENTS_SQL})"""
CALENDAR_PARTS_SQL = f"""
SELECT city, parameter, value, local_time, strftime(local_time, '%Y-%m-%d') AS date,
       strftime(local_time, '%Y') AS date_year, strftime(local_time, '%m') AS date_month,
       strftime(local_time, '%d') AS date_day, strftime(local_time, '%Y-%m') AS date_year_month
FROM (SELECT *, strptime(substr(datetime, 1, 19), '%Y-%m-%dT%H:%M:%S') AS local_time FROM ({FLATTEN_MEASUREMENTS_SQL}))"""
CITY_FROM_LOCATION_SQL = f"""
SELECT location, split_part(location, ',', 1) AS city FROM (SELECT DISTINCT m.location FROM ({_MEASUREMENTS_SQL}))"""
PARSE_LOCAL_TIME_SQL = f"""
SELECT text, strptime(substr(text, 1, 19), '%Y-%m-%dT%H:%M:%S') AS local_time
FROM (SELECT DISTINCT m.date.local AS text FROM ({_MEASUREMENTS_SQL}))"""


def _mean_sql(period: str) -> str:
    return f"""
SELECT parameter, {period}, city, avg(value) AS value FROM ({CALENDAR_PARTS_SQL})
WHERE parameter IS NOT NULL AND {period} IS NOT NULL AND city IS NOT NULL
GROUP BY parameter, {period}, city"""


def _pivot_sql(period: str, parameters: Sequence[str]) -> str:
    cols = ", ".join(f"avg(value) FILTER (WHERE parameter = '{p}') AS {p}" for p in parameters)
    listed = ", ".join(f"'{p}'" for p in parameters)
    return f"""
SELECT {period}, city, {cols} FROM ({CALENDAR_PARTS_SQL})
WHERE parameter IN ({listed}) AND value IS NOT NULL AND {period} IS NOT NULL AND city IS NOT NULL
GROUP BY {period}, city"""


_FOUND_PARAMETERS = ("co", "no2", "o3", "pm10", "pm25", "so2")
MONTHLY_MEAN_SQL = _mean_sql("date_year_month")
DAILY_MEAN_SQL = _mean_sql("date")
MONTHLY_PIVOT_SQL = _pivot_sql("date_year_month", _FOUND_PARAMETERS)
DAILY_PIVOT_SQL = _pivot_sql("date", _FOUND_PARAMETERS)
ALL_CITIES_DAILY_REPORT_SQL = _pivot_sql("date", REPORT_PARAMETERS)


def _series_sql(city: str, parameter: str) -> str:
    return f"SELECT date, {parameter} AS value, pm10 FROM ({DAILY_PIVOT_SQL}) WHERE city = '{city}' ORDER BY date"


CITY_SERIES_SQL = _series_sql("Warszawa", "no2")
CITY_AIR_REPORT_SQL = _series_sql("Krakow", "pm25")
READ_CITY_FEED_SQL = """
SELECT request_id, coalesce(json_valid(body), false) AS valid,
  CASE WHEN json_valid(body) AND json_type(body, '$.status') = 'VARCHAR' THEN json_extract_string(body, '$.status') END
    AS feed_status,
  CASE WHEN json_valid(body) AND json_type(body, '$.data.aqi') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(body, '$.data.aqi') AS DOUBLE) END AS aqi
FROM api_responses WHERE endpoint = 'feed'"""
FAILED_REQUESTS_SQL = "SELECT request_id, endpoint, url, status FROM api_responses WHERE status <> 200"
REQUEST_URL_SQL = """
SELECT country_id, city, CAST(w AS DATE) AS date_from, CAST(w + INTERVAL 7 DAY AS DATE) AS date_to,
  'https://api.airquality.example/v2/measurements?country=' || replace(url_encode(country_id), '%20', '+')
  || '&city=' || replace(url_encode(city), '%20', '+') || '&date_from=' || strftime(w, '%Y-%m-%d')
  || '&date_to=' || strftime(w + INTERVAL 7 DAY, '%Y-%m-%d') || '&limit=100000' AS url
FROM city_areas, unnest(generate_series(DATE '2024-01-01', DATE '2024-02-29', INTERVAL 7 DAY)) AS g(w)"""


def _network_day_sql(pollutant: str, column: str) -> str:
    return f"""
SELECT country_id, city, day, '{pollutant}' AS pollutant, avg(v) AS sensor_mean, count(v) AS sensors FROM (
  SELECT country_id, city, CAST(hour AS DATE) AS day, sensor_id, avg(v) AS v FROM (
    SELECT country_id, city, sensor_id, date_trunc('hour', timestamp) AS hour, avg(CAST({column} AS DOUBLE)) AS v
    FROM raw_readings WHERE {column} IS NOT NULL AND NOT isnan({column}) AND sensor_id IS NOT NULL GROUP BY ALL)
  GROUP BY ALL)
GROUP BY country_id, city, day"""


SENSORS_VS_STATIONS_SQL = f"""
SELECT s.country_id, s.city, s.day, s.pollutant, s.station_mean, n.sensor_mean, n.sensors FROM (
  SELECT m.country AS country_id, split_part(m.location, ',', 1) AS city, CAST(substr(m.date.utc, 1, 10) AS DATE) AS day,
    m.parameter AS pollutant, avg(m.value) AS station_mean
  FROM ({_MEASUREMENTS_SQL}) WHERE m.value IS NOT NULL GROUP BY ALL) s
JOIN ({_network_day_sql('pm10', 'p1')} UNION ALL {_network_day_sql('pm25', 'p2')}) n
  ON n.country_id = s.country_id AND n.city = s.city AND n.day = s.day AND n.pollutant = s.pollutant"""
