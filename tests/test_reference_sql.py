"""Each job against the DuckDB statement of what it returns, over the same tables."""

from __future__ import annotations

import os

import pytest

from tessera.plans import air, governance, lineage, sensors, streams
from tests.compare import diff, duck, duck_rows, spark_rows

# (job, reference SQL, whether row order is part of the result)
CASES = {
    "city_from_location": (air.city_from_location, air.CITY_FROM_LOCATION_SQL, False),
    "parse_local_time": (air.parse_local_time, air.PARSE_LOCAL_TIME_SQL, False),
    "city_series": (air.city_series, air.CITY_SERIES_SQL, True),
    "request_url": (air.request_url, air.REQUEST_URL_SQL, False),
    "read_city_feed": (air.read_city_feed, air.READ_CITY_FEED_SQL, False),
    "failed_requests": (air.failed_requests, air.FAILED_REQUESTS_SQL, False),
    "city_air_report": (air.city_air_report, air.CITY_AIR_REPORT_SQL, True),
    "all_cities_daily_report": (air.all_cities_daily_report, air.ALL_CITIES_DAILY_REPORT_SQL, False),
    "read_cities": (air.read_cities, air.READ_CITIES_SQL, False),
    "rank_cities": (air.rank_cities, air.RANK_CITIES_SQL, True),
    "flatten_measurements": (air.flatten_measurements, air.FLATTEN_MEASUREMENTS_SQL, False),
    "calendar_parts": (air.calendar_parts, air.CALENDAR_PARTS_SQL, False),
    "monthly_mean": (air.monthly_mean, air.MONTHLY_MEAN_SQL, False),
    "daily_mean": (air.daily_mean, air.DAILY_MEAN_SQL, False),
    "monthly_pivot": (air.monthly_pivot, air.MONTHLY_PIVOT_SQL, False),
    "daily_pivot": (air.daily_pivot, air.DAILY_PIVOT_SQL, False),
    "copy_group_access": (governance.copy_group_access, governance.COPY_GROUP_ACCESS_SQL, False),
    "owner_repair_from_grants": (governance.owner_repair_from_grants, governance.OWNER_REPAIR_FROM_GRANTS_SQL, False),
    "owner_repair_from_metadata": (governance.owner_repair_from_metadata,
                                   governance.OWNER_REPAIR_FROM_METADATA_SQL, False),
    "owner_plans_agree": (governance.owner_plans_agree, governance.OWNER_PLANS_AGREE_SQL, False),
    "plan_schema_grants": (governance.plan_schema_grants, governance.PLAN_SCHEMA_GRANTS_SQL, False),
    "plan_table_grants": (governance.plan_table_grants, governance.PLAN_TABLE_GRANTS_SQL, False),
    "plan_owner_transfer": (governance.plan_owner_transfer, governance.PLAN_OWNER_TRANSFER_SQL, False),
    "plan_owner_fix_from_grants": (governance.plan_owner_fix_from_grants,
                                   governance.PLAN_OWNER_FIX_FROM_GRANTS_SQL, False),
    "plan_owner_fix_from_metadata": (governance.plan_owner_fix_from_metadata,
                                     governance.PLAN_OWNER_FIX_FROM_METADATA_SQL, False),
    "list_schemas": (governance.list_schemas, governance.LIST_SCHEMAS_SQL, False),
    "list_tables": (governance.list_tables, governance.LIST_TABLES_SQL, False),
    "scan_table_metadata": (governance.scan_table_metadata, governance.SCAN_TABLE_METADATA_SQL, False),
    "qualified_name": (governance.qualified_name, governance.QUALIFIED_NAME_SQL, False),
    "grants_for_tables": (governance.grants_for_tables, governance.GRANTS_FOR_TABLES_SQL, False),
    "dedupe_grants": (governance.dedupe_grants, governance.DEDUPE_GRANTS_SQL, False),
    "grants_of": (governance.grants_of, governance.GRANTS_OF_SQL, False),
    "owned_tables": (governance.owned_tables, governance.OWNED_TABLES_SQL, False),
    "schema_grants": (governance.schema_grants, governance.SCHEMA_GRANTS_SQL, False),
    "table_grants": (governance.table_grants, governance.TABLE_GRANTS_SQL, False),
    "approved_ownerships": (governance.approved_ownerships, governance.APPROVED_OWNERSHIPS_SQL, False),
    "unapproved_owners": (governance.unapproved_owners, governance.UNAPPROVED_OWNERS_SQL, False),
    "tables_without_approved_owner": (governance.tables_without_approved_owner,
                                      governance.TABLES_WITHOUT_APPROVED_OWNER_SQL, False),
    "corpus_dependency_edges": (lineage.corpus_dependency_edges, lineage.CORPUS_DEPENDENCY_EDGES_SQL, False),
    "graph_nodes": (lineage.graph_nodes, lineage.GRAPH_NODES_SQL, False),
    "topological_generations": (lineage.topological_generations, lineage.TOPOLOGICAL_GENERATIONS_SQL, False),
    "layer_positions": (lineage.layer_positions, lineage.LAYER_POSITIONS_SQL, False),
    "node_class": (lineage.node_class, lineage.NODE_CLASS_SQL, False),
    "table_dependency_graph": (lineage.table_dependency_graph, lineage.TABLE_DEPENDENCY_GRAPH_SQL, False),
    "dependency_cycles": (lineage.dependency_cycles, lineage.DEPENDENCY_CYCLES_SQL, False),
    "lineage_cache_report": (lineage.lineage_cache_report, lineage.LINEAGE_CACHE_REPORT_SQL, True),
    "read_scripts": (lineage.read_scripts, lineage.READ_SCRIPTS_SQL, False),
    "split_blocks": (lineage.split_blocks, lineage.SPLIT_BLOCKS_SQL, False),
    "extract_writes": (lineage.extract_writes, lineage.EXTRACT_WRITES_SQL, False),
    "extract_reads": (lineage.extract_reads, lineage.EXTRACT_READS_SQL, False),
    "extract_union_reads": (lineage.extract_union_reads, lineage.EXTRACT_UNION_READS_SQL, False),
    "extract_cached": (lineage.extract_cached, lineage.EXTRACT_CACHED_SQL, False),
    "dependency_edges": (lineage.dependency_edges, lineage.DEPENDENCY_EDGES_SQL, False),
    "drop_self_edges": (lineage.drop_self_edges, lineage.DROP_SELF_EDGES_SQL, False),
    "source_fanout": (lineage.source_fanout, lineage.SOURCE_FANOUT_SQL, False),
    "flag_cached": (lineage.flag_cached, lineage.FLAG_CACHED_SQL, False),
    "cache_candidates": (lineage.cache_candidates, lineage.CACHE_CANDIDATES_SQL, False),
    "rank_sources": (lineage.rank_sources, lineage.RANK_SOURCES_SQL, True),
    "flatten_snapshot": (sensors.flatten_snapshot, sensors.FLATTEN_SNAPSHOT_SQL, False),
    "cast_numeric": (sensors.cast_numeric, sensors.CAST_NUMERIC_SQL, False),
    "filter_bbox": (sensors.filter_bbox, sensors.FILTER_BBOX_SQL, False),
    "filter_sensors": (sensors.filter_sensors, sensors.FILTER_SENSORS_SQL, False),
    "distinct_sensor_keys": (sensors.distinct_sensor_keys, sensors.DISTINCT_SENSOR_KEYS_SQL, False),
    "discover_sensors": (sensors.discover_sensors, sensors.DISCOVER_SENSORS_SQL, False),
    "archive_manifest": (sensors.archive_manifest, sensors.ARCHIVE_MANIFEST_SQL, False),
    "read_sensor_archive": (sensors.read_sensor_archive, sensors.READ_SENSOR_ARCHIVE_SQL, False),
    "failed_fetches": (sensors.failed_fetches, sensors.FAILED_FETCHES_SQL, False),
    "union_by_name": (sensors.union_by_name, sensors.UNION_BY_NAME_SQL, False),
    "parse_timestamp": (sensors.parse_timestamp, sensors.PARSE_TIMESTAMP_SQL, False),
    "tag_region": (sensors.tag_region, sensors.TAG_REGION_SQL, False),
    "conform_to_schema": (sensors.conform_to_schema, sensors.CONFORM_TO_SCHEMA_SQL, False),
    "scan_slice": (sensors.scan_slice, sensors.SCAN_SLICE_SQL, False),
    "hour_bucket": (sensors.hour_buckets, sensors.HOUR_BUCKET_SQL, False),
    "sensor_hourly_mean": (sensors.sensor_hourly_mean, sensors.SENSOR_HOURLY_MEAN_SQL, False),
    "city_hourly_mean": (sensors.city_hourly_mean, sensors.CITY_HOURLY_MEAN_SQL, False),
    "sensor_period_mean": (sensors.sensor_period_mean, sensors.SENSOR_PERIOD_MEAN_SQL, False),
    "network_mean": (sensors.network_mean, sensors.NETWORK_MEAN_SQL, False),
    "load_counts": (sensors.load_counts, sensors.LOAD_COUNTS_SQL, False),
    "load_raw_archive": (sensors.load_raw_archive, sensors.LOAD_RAW_ARCHIVE_SQL, False),
    "areas_without_files": (sensors.areas_without_files, sensors.AREAS_WITHOUT_FILES_SQL, False),
    "skipped_archive_files": (sensors.skipped_archive_files, sensors.SKIPPED_ARCHIVE_FILES_SQL, False),
    "load_all_areas": (sensors.load_all_areas, sensors.LOAD_ALL_AREAS_SQL, False),
    "extract_reads_clean": (lineage.extract_reads_clean, lineage.EXTRACT_READS_CLEAN_SQL, False),
    "change_impact": (lineage.change_impact, lineage.CHANGE_IMPACT_SQL, False),
    "unused_tables": (lineage.unused_tables, lineage.UNUSED_TABLES_SQL, False),
    "table_readers": (governance.table_readers, governance.TABLE_READERS_SQL, False),
    "raw_table_gaps": (sensors.raw_table_gaps, sensors.RAW_TABLE_GAPS_SQL, False),
    "sensors_vs_stations": (air.sensors_vs_stations, air.SENSORS_VS_STATIONS_SQL, False),
    "load_report": (sensors.load_report, sensors.LOAD_REPORT_SQL, False),
    "load_hourly": (sensors.load_hourly, sensors.LOAD_HOURLY_SQL, False),
    "sensor_region_run": (sensors.sensor_region_run, sensors.SENSOR_REGION_RUN_SQL, False),
    "sensor_day_summary": (sensors.sensor_day_summary, sensors.SENSOR_DAY_SUMMARY_SQL, False),
    "delete_raw_slice": (sensors.delete_raw_slice, sensors.DELETE_RAW_SLICE_SQL, False),
    "stream_archive_ingest": (streams.stream_archive_ingest, streams.STREAM_ARCHIVE_INGEST_SQL, False),
    "stream_hourly_means": (streams.stream_hourly_means, streams.STREAM_HOURLY_MEANS_SQL, False),
}

# Jobs that write tables or loop over graph rounds; checked at the smallest scale only.
SLOW = {"load_raw_archive", "load_report", "load_all_areas", "sensor_region_run", "delete_raw_slice", "stream_archive_ingest", "stream_hourly_means",
        "topological_generations", "layer_positions", "table_dependency_graph", "dependency_cycles", "change_impact"}


def _folders(root: str) -> list[tuple[str, str]]:
    out = [("sf0.001", os.path.join(root, "sf0.001"))]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(("odd", odd))
    return out


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name):
    job, sql, ordered = CASES[name]
    for label, folder in _folders(data_root):
        if label != "sf0.001" and name in SLOW:
            continue
        got = spark_rows(job(spark, folder))
        want = duck_rows(duck(folder), sql)
        problems = diff(got, want, ordered=ordered)
        assert not problems, f"{name} on {label}: {problems}"


NESTED = {
    "read_measurements": (
        "read_measurements",
        ["request_id", "location_id", "location", "parameter", "value", "unit", "date.utc", "date.local",
         "coordinates.latitude", "coordinates.longitude", "country"],
        f"SELECT request_id, m.locationId, m.location, m.parameter, m.value, m.unit, m.date.utc, m.date.local, "
        f"m.coordinates.latitude, m.coordinates.longitude, m.country FROM ({air._MEASUREMENTS_SQL})",
    ),
    "read_sensor_snapshot": (
        "read_sensor_snapshot",
        ["id", "sampling_rate", "timestamp", "location.id", "location.latitude", "location.longitude",
         "location.altitude", "location.country", "location.exact_location", "location.indoor", "sensor.id",
         "sensor.pin", "sensor.sensor_type.name", "sensor.sensor_type.manufacturer", "size(sensordatavalues)"],
        "SELECT id, sampling_rate, timestamp, location.id, location.latitude, location.longitude, location.altitude, "
        "location.country, location.exact_location, location.indoor, sensor.id, sensor.pin, sensor.sensor_type.name, "
        "sensor.sensor_type.manufacturer, CAST(len(sensordatavalues) AS INTEGER) FROM sensor_reports",
    ),
}


@pytest.mark.parametrize("name", sorted(NESTED))
def test_nested_readers_match_reference_sql(spark, data_root, name):
    module = air if name == "read_measurements" else sensors
    job = getattr(module, NESTED[name][0])
    for label, folder in _folders(data_root):
        df = job(spark, folder).selectExpr(*NESTED[name][1])
        problems = diff(spark_rows(df), duck_rows(duck(folder), NESTED[name][2]))
        assert not problems, f"{name} on {label}: {problems}"
