"""Physical plan checks: pruning, pushdown and no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from tessera.operators import tables as t
from tessera.plans import air, governance, lineage, sensors
from tessera.schemas import RAW_SCHEMA


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("job", [
    air.all_cities_daily_report, air.rank_cities, air.read_city_feed, governance.grants_for_tables,
    governance.plan_owner_fix_from_grants, governance.plan_table_grants, lineage.lineage_cache_report, lineage.corpus_dependency_edges, sensors.read_sensor_archive,
    sensors.city_hourly_mean, sensors.network_mean, sensors.discover_sensors,
])
def test_no_python_evaluation(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_slice_scan_prunes_partitions(spark, data_root):
    tables = sensors.prepare_tables(spark, os.path.join(data_root, "sf0.001"), "test_prune")
    sl = t.Slice("PL", "Krakow", "2024-01-01", "2024-01-02")
    plan = _plan(t.scan_slice(spark.table(tables.raw), sl))
    part = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert part and "day" in part[0] and "Krakow" in part[0]


def test_flat_slice_scan_pushes_filters(spark, data_root):
    plan = _plan(sensors.scan_slice(spark, os.path.join(data_root, "sf0.001")))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and "Krakow" in pushed[0] and "timestamp" in pushed[0]


def test_two_column_projection_reads_two_columns(spark, data_root):
    plan = _plan(sensors.hour_buckets(spark, os.path.join(data_root, "sf0.001")))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert schema.strip().endswith("struct<sensor_id:int,timestamp:timestamp>")
    assert RAW_SCHEMA  # the table has ten columns; only two are read


def test_failed_fetches_read_no_bodies(spark, data_root):
    plan = _plan(sensors.failed_fetches(spark, os.path.join(data_root, "sf0.001")))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "error:" in schema and "body:" not in schema
