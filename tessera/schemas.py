"""Declared schemas of the inputs and of the raw and hourly tables."""

from __future__ import annotations

from pyspark.sql import types as T

# One report of the sensor network snapshot, as the feed sends it.
SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("sampling_rate", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("location", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("altitude", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("exact_location", T.IntegerType()),
        T.StructField("indoor", T.IntegerType()),
    ])),
    T.StructField("sensor", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("pin", T.StringType()),
        T.StructField("sensor_type", T.StructType([
            T.StructField("name", T.StringType()),
            T.StructField("manufacturer", T.StringType()),
        ])),
    ])),
    T.StructField("sensordatavalues", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("value_type", T.StringType()),
    ]))),
])

# City list response body.
CITIES_BODY_SCHEMA = T.StructType([
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("locations", T.LongType()),
    ]))),
])

MEASUREMENT_SCHEMA = T.StructType([
    T.StructField("locationId", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("parameter", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("date", T.StructType([
        T.StructField("utc", T.StringType()),
        T.StructField("local", T.StringType()),
    ])),
    T.StructField("unit", T.StringType()),
    T.StructField("coordinates", T.StructType([
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ])),
    T.StructField("country", T.StringType()),
])

# Measurement response body.
MEASUREMENTS_BODY_SCHEMA = T.StructType([
    T.StructField("results", T.ArrayType(MEASUREMENT_SCHEMA)),
])

# Columns of the raw reading table, in its own order.
RAW_SCHEMA = T.StructType([
    T.StructField("country_id", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("sensor_id", T.IntegerType()),
    T.StructField("sensor_type", T.StringType()),
    T.StructField("location", T.IntegerType()),
    T.StructField("lat", T.FloatType()),
    T.StructField("lon", T.FloatType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("p1", T.FloatType()),
    T.StructField("p2", T.FloatType()),
])

# Columns of the hourly table, in its own order.
HOURLY_SCHEMA = T.StructType([
    T.StructField("country_id", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("datetime", T.TimestampType()),
    T.StructField("sensor_id", T.IntegerType()),
    T.StructField("location", T.IntegerType()),
    T.StructField("lat", T.FloatType()),
    T.StructField("lon", T.FloatType()),
    T.StructField("p1", T.FloatType()),
    T.StructField("p2", T.FloatType()),
])

# Typed fields of a daily archive file, by header name.
ARCHIVE_FIELDS = (
    ("sensor_id", T.IntegerType()),
    ("sensor_type", T.StringType()),
    ("location", T.IntegerType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("timestamp", T.StringType()),
    ("P1", T.DoubleType()),
    ("P2", T.DoubleType()),
)

GRANT_COLUMNS = ("Principal", "ActionType", "ObjectType", "ObjectKey")

PLAN_SCHEMA = T.StructType([
    T.StructField("object_type", T.StringType()),
    T.StructField("object_key", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("principal", T.StringType()),
    T.StructField("statement", T.StringType()),
])
