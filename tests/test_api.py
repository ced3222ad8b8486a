"""API response parsing on responses built here, including broken ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera import functions as fn
from tessera.operators import measurements as m
from tessera.sources import api

SCHEMA = "request_id long, endpoint string, url string, status int, body string"


def test_city_feed_never_fails_on_bad_bodies(spark):
    # made-up station feeds: a good one, a truncated one, an error report, odd shapes and a missing body
    rows = [
        (1, "feed", "u", 200, '{"status":"ok","data":{"aqi":139}}'),
        (2, "feed", "u", 200, '{"status":"ok","data":{"aqi":1'),
        (3, "feed", "u", 200, '{"status":"error","data":"Unknown station"}'),
        (4, "feed", "u", 200, '{"status":"ok","data":{"aqi":"-"}}'),
        (5, "feed", "u", 500, None),
        (6, "feed", "u", 200, '[1, 2]'),
        (7, "feed", "u", 200, '{"status":7,"data":{"aqi":12.5}}'),
        (8, "cities", "u", 200, '{"results":[]}'),
        (9, "feed", "u", 200, '{"status":"no","x":{"y":1,"y":2},"status":"ok","data":{"aqi":3}}'),
        (10, "feed", "u", 200, "{'status':'ok'}"),
        (11, "feed", "u", 200, '{"a":NaN,"a":1}'),
        (12, "feed", "u", 200, '{"a":1,"a":2} {}'),
    ]
    got = {r.request_id: (r.valid, r.feed_status, r.aqi)
           for r in api.read_city_feed(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (True, "ok", 139.0), 2: (False, None, None), 3: (True, "error", None), 4: (True, "ok", None),
                   5: (False, None, None), 6: (True, None, None), 7: (True, None, 12.5),
                   9: (True, "ok", 3.0), 10: (False, None, None), 11: (False, None, None), 12: (False, None, None)}


def test_invalid_city_list_fails(spark):
    rows = [(1, "cities", "u", 200, '{"results":[{"city":"A","count":1}')]
    with pytest.raises(Exception):
        api.read_cities(spark.createDataFrame(rows, SCHEMA)).collect()


def test_failed_requests_are_the_non_200_rows(spark):
    rows = [(1, "measurements", "u1", 200, "{}"), (2, "measurements", "u2", 429, "{}"), (3, "cities", "u3", 500, None)]
    got = sorted(r.request_id for r in api.failed_requests(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [2, 3]


def test_rank_ties_break_by_city(spark):
    cities = spark.createDataFrame([(1, "PL", "b", 5, 1), (1, "PL", "a", 5, 1), (1, "PL", "c", 9, 1), (2, "DE", "x", 1, 1)],
                                   "request_id long, country string, city string, count long, locations long")
    got = [tuple(r) for r in m.rank_cities(cities).collect()]
    assert got == [(1, 1, "c", 9), (1, 2, "a", 5), (1, 3, "b", 5), (2, 1, "x", 1)]


def test_request_url_encodes_blanks_and_unicode(spark):
    df = spark.createDataFrame([("PL", "Nowy Sącz")], "country_id string, city string")
    url = df.select(fn.request_url("https://api.example/v2/measurements",
                                   [("country", F.col("country_id")), ("city", F.col("city")),
                                    ("limit", F.lit(100000))])).first()[0]
    assert url == "https://api.example/v2/measurements?country=PL&city=Nowy+S%C4%85cz&limit=100000"


def test_measurements_keep_repeats_and_nulls(spark):
    body = ('{"results":[{"locationId":1,"location":"A, x","parameter":null,"value":-1,"date":{"utc":"u","local":'
            '"2024-01-01T01:00:00+01:00"},"coordinates":null},{"locationId":1,"location":"A, x","parameter":null,'
            '"value":-1,"date":{"utc":"u","local":"2024-01-01T01:00:00+01:00"},"coordinates":null}]}')
    rows = [(1, "measurements", "u", 200, body)]
    flat = m.flatten_measurements(api.read_measurements(spark.createDataFrame(rows, SCHEMA)))
    got = [tuple(r) for r in flat.collect()]
    assert got == [("A, x", None, -1.0, "2024-01-01T01:00:00+01:00", None, None, "A")] * 2


def test_station_means_skip_values_that_are_not_numbers(spark):
    rows = [("PL", "Krakow, A", "pm10", 5.0, ("2024-01-01T01:00:00Z",)), ("PL", "Krakow", "pm10", float("nan"), ("2024-01-01T02:00:00Z",)),
            ("PL", "Krakow", "pm10", None, ("2024-01-01T03:00:00Z",)), ("PL", "Lodz", "pm10", float("nan"), ("2024-01-01T02:00:00Z",))]
    table = spark.createDataFrame(rows, "country string, location string, parameter string, value double, date struct<utc:string>")
    got = m.station_daily_mean(table, ("pm10",)).collect()
    assert [(r.city, r.station_mean) for r in got] == [("Krakow", 5.0)]
