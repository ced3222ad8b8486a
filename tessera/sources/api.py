"""Responses of the public air-quality API: city lists, measurements, station feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.schemas import CITIES_BODY_SCHEMA, MEASUREMENTS_BODY_SCHEMA


def _ok(responses: DataFrame, endpoint: str) -> DataFrame:
    return responses.where((F.col("endpoint") == endpoint) & (F.col("status") == 200))


def read_cities(responses: DataFrame) -> DataFrame:
    """One row per city listed in successful city-list responses.

    A body that is not valid JSON fails the job.
    """
    body = F.from_json("body", CITIES_BODY_SCHEMA, {"mode": "FAILFAST"})
    return (
        _ok(responses, "cities")
        .select("request_id", F.explode(body.getField("results")).alias("r"))
        .select("request_id", "r.country", "r.city", "r.count", "r.locations")
    )


def read_measurements(responses: DataFrame) -> DataFrame:
    """One nested row per measurement result of successful responses, repeats kept."""
    body = F.from_json("body", MEASUREMENTS_BODY_SCHEMA, {"mode": "FAILFAST"})
    return (
        _ok(responses, "measurements")
        .select("request_id", F.explode(body.getField("results")).alias("m"))
        .select(
            "request_id",
            F.col("m.locationId").alias("location_id"),
            "m.location",
            "m.parameter",
            "m.value",
            "m.unit",
            "m.date",
            "m.coordinates",
            "m.country",
        )
    )


# Plain JSON: no quotes but double ones, and no NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _one_json_value(body: Column) -> Column:
    """Whether a text is one well-formed JSON value; objects may repeat names."""
    items = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", STRICT_JSON)
    field = F.from_json(F.concat(F.lit('{"v":'), body, F.lit("}")), "v string, _corrupt_record string", STRICT_JSON)
    return (F.size(items) == 1) & field["_corrupt_record"].isNull()


def read_city_feed(responses: DataFrame) -> DataFrame:
    """Station feeds parsed without a schema; invalid bodies never fail the job.

    ``valid`` tells whether the body is well-formed JSON, ``feed_status`` is
    the top-level status text and ``aqi`` the number at ``data.aqi`` (null
    when absent or not a number). Where an object repeats a name, its last
    value counts.
    """
    payload = F.try_parse_json("body")
    # That parser turns down objects with repeated names; these are read by the fields wanted here.
    fields = F.when(payload.isNull(), F.from_json("body", "status variant, data struct<aqi:variant>", STRICT_JSON))
    valid = payload.isNotNull() | F.coalesce(_one_json_value(F.col("body")), F.lit(False))
    aqi = F.coalesce(F.try_variant_get(payload, "$.data.aqi", "variant"), fields["data"]["aqi"])
    status = F.coalesce(F.try_variant_get(payload, "$.status", "variant"), fields["status"])
    aqi_type = F.schema_of_variant("aqi_v")
    numeric = aqi_type.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | aqi_type.startswith("DECIMAL")
    return (
        responses.where(F.col("endpoint") == "feed")
        .select("request_id", valid.alias("valid"), F.when(valid, aqi).alias("aqi_v"), F.when(valid, status).alias("status_v"))
        .select(
            "request_id",
            "valid",
            F.when(F.schema_of_variant("status_v") == "STRING", F.try_variant_get("status_v", "$", "string")).alias("feed_status"),
            F.when(numeric, F.try_variant_get("aqi_v", "$", "double")).alias("aqi"),
        )
    )


def failed_requests(responses: DataFrame) -> DataFrame:
    """Responses that carry no usable body (status other than 200), for a rerun."""
    return responses.where(F.col("status") != 200).select("request_id", "endpoint", "url", "status")
