"""Jobs over catalog snapshots: listings, grant classes and change plans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tessera.functions import qualified_name as qualified
from tessera.operators import governance as g
from tessera.session import job_dir, read_table
from tessera.sources import catalog

APPROVED_OWNERS = ("data_platform", "data_stewards")
NEW_OWNER = "data_platform"
SOURCE_GROUP = "data_stewards"
TARGET_GROUP = "analysts"


def _tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_tables")


def _grants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_grants")


def write_plan(spark: SparkSession, plan: DataFrame, name: str) -> DataFrame:
    """Write a change plan as a Parquet table in the shared folder and read it back."""
    path = f"{job_dir(spark, name)}/plan"
    plan.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def list_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schemas holding at least one listed table."""
    return catalog.list_schemas(_tables(spark, data_dir))


def list_tables(spark: SparkSession, data_dir: str, schemas: Sequence[str] | None = ("sandbox",)) -> DataFrame:
    """Tables of the chosen schemas (all when ``schemas`` is None), without temp views."""
    return catalog.list_tables(_tables(spark, data_dir), schemas)


def scan_table_metadata(spark: SparkSession, data_dir: str, schemas: Sequence[str] | None = None) -> DataFrame:
    """Schema, table and owner of the listed tables."""
    return catalog.scan_table_metadata(_tables(spark, data_dir), schemas)


def qualified_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain and quoted qualified names of the listed tables."""
    return catalog.listed_tables(_tables(spark, data_dir)).select(
        "table_id",
        qualified("table_schema", "table_name").alias("plain"),
        qualified("table_schema", "table_name", quoted=True).alias("quoted"),
    )


def grants_for_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grant rows visible from the listed tables."""
    return g.grants_for_tables(_tables(spark, data_dir), _grants(spark, data_dir))


def dedupe_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct grant row once."""
    return g.dedupe_grants(_grants(spark, data_dir))


def grants_of(spark: SparkSession, data_dir: str, principal: str = TARGET_GROUP) -> DataFrame:
    """Grants held by one principal, exact match."""
    return g.grants_of(_grants(spark, data_dir), principal)


def owned_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table ownership grants, once each."""
    return g.owned_tables(_grants(spark, data_dir))


def schema_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema-level grants other than select denials, once each."""
    return g.schema_grants(_grants(spark, data_dir))


def table_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grants below schema level other than ownership, once each."""
    return g.table_grants(_grants(spark, data_dir))


def approved_ownerships(spark: SparkSession, data_dir: str, approved: Sequence[str] = APPROVED_OWNERS) -> DataFrame:
    """Table ownerships held by an approved principal."""
    return g.approved_ownerships(_grants(spark, data_dir), approved)


def unapproved_owners(spark: SparkSession, data_dir: str, approved: Sequence[str] = APPROVED_OWNERS) -> DataFrame:
    """Listed tables whose owner is missing, empty or not approved."""
    return g.unapproved_owners(_tables(spark, data_dir), approved)


def tables_without_approved_owner(spark: SparkSession, data_dir: str,
                                  approved: Sequence[str] = APPROVED_OWNERS) -> DataFrame:
    """Listed tables that no approved principal owns according to the grants."""
    return g.tables_without_approved_owner(_tables(spark, data_dir), _grants(spark, data_dir), approved)


def plan_schema_grants(spark: SparkSession, data_dir: str, source: str = SOURCE_GROUP,
                       target: str = TARGET_GROUP) -> DataFrame:
    """A grant to the target group for each schema-level grant of the source group."""
    return g.plan_schema_grants(_grants(spark, data_dir), source, target)


def plan_table_grants(spark: SparkSession, data_dir: str, source: str = SOURCE_GROUP,
                      target: str = TARGET_GROUP) -> DataFrame:
    """A grant to the target group for each table-level grant of the source group."""
    return g.plan_table_grants(_grants(spark, data_dir), source, target)


def plan_owner_transfer(spark: SparkSession, data_dir: str, source: str = SOURCE_GROUP,
                        new_owner: str = NEW_OWNER) -> DataFrame:
    """An owner change to the new owner for each table the source group owns."""
    return g.plan_owner_transfer(_grants(spark, data_dir), source, new_owner)


def plan_owner_fix_from_grants(spark: SparkSession, data_dir: str, approved: Sequence[str] = APPROVED_OWNERS,
                               new_owner: str = NEW_OWNER) -> DataFrame:
    """An owner change for each listed table lacking an approved ownership grant."""
    return g.plan_owner_fix_from_grants(_tables(spark, data_dir), _grants(spark, data_dir), approved, new_owner)


def plan_owner_fix_from_metadata(spark: SparkSession, data_dir: str, approved: Sequence[str] = APPROVED_OWNERS,
                                 new_owner: str = NEW_OWNER) -> DataFrame:
    """An owner change for each listed table whose owner is unapproved, empty or missing."""
    return g.plan_owner_fix_from_metadata(_tables(spark, data_dir), approved, new_owner)


def copy_group_access(spark: SparkSession, data_dir: str, source: str = SOURCE_GROUP, target: str = TARGET_GROUP,
                      new_owner: str = NEW_OWNER) -> DataFrame:
    """Plan copying a group's grants to another group and moving its tables; written as a table."""
    plan = g.copy_group_access(_tables(spark, data_dir), _grants(spark, data_dir), source, target, new_owner)
    return write_plan(spark, plan, "copy_group_access")


def owner_repair_from_grants(spark: SparkSession, data_dir: str, approved: Sequence[str] = APPROVED_OWNERS,
                             new_owner: str = NEW_OWNER) -> DataFrame:
    """Owner changes for listed tables that no approved principal owns per the grants; written as a table."""
    plan = plan_owner_fix_from_grants(spark, data_dir, approved, new_owner)
    return write_plan(spark, plan, "owner_repair_from_grants")


def owner_repair_from_metadata(spark: SparkSession, data_dir: str, approved: Sequence[str] = APPROVED_OWNERS,
                               new_owner: str = NEW_OWNER) -> DataFrame:
    """Owner changes for tables whose listed owner is unapproved, empty or missing; written as a table."""
    plan = plan_owner_fix_from_metadata(spark, data_dir, approved, new_owner)
    return write_plan(spark, plan, "owner_repair_from_metadata")


def owner_plans_agree(spark: SparkSession, data_dir: str, approved: Sequence[str] = APPROVED_OWNERS,
                      new_owner: str = NEW_OWNER) -> DataFrame:
    """Object keys picked by only one of the two owner repairs; no rows means they agree."""
    return g.plans_disagree(
        plan_owner_fix_from_grants(spark, data_dir, approved, new_owner),
        plan_owner_fix_from_metadata(spark, data_dir, approved, new_owner),
        "grants", "metadata")


def table_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who can read each table, and whether by a grant on the table, its schema or the catalog."""
    return g.table_readers(_tables(spark, data_dir), _grants(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states in SQL what the job of the same name returns, over
# views named after the input tables. Tests compare the jobs with them.

_QUOTED_SQL = "'`' || replace(table_schema, '`', '``') || '`.`' || replace(table_name, '`', '``') || '`'"
_LISTED_SQL = f"SELECT *, {_QUOTED_SQL} AS object_key FROM catalog_tables WHERE NOT is_temporary"
_APPROVED_SQL = "('data_platform', 'data_stewards')"

LIST_SCHEMAS_SQL = "SELECT DISTINCT table_schema FROM catalog_tables WHERE NOT is_temporary"
LIST_TABLES_SQL = ("SELECT table_schema, table_name FROM catalog_tables "
                   "WHERE NOT is_temporary AND table_schema IN ('sandbox')")
SCAN_TABLE_METADATA_SQL = "SELECT table_schema, table_name, table_owner FROM catalog_tables WHERE NOT is_temporary"
QUALIFIED_NAME_SQL = (f"SELECT table_id, table_schema || '.' || table_name AS plain, {_QUOTED_SQL} AS quoted "
                      "FROM catalog_tables WHERE NOT is_temporary")
GRANTS_FOR_TABLES_SQL = f"""
WITH t AS ({_LISTED_SQL})
SELECT Principal, ActionType, ObjectType, ObjectKey FROM access_grants
WHERE (ObjectType = 'TABLE' AND ObjectKey IN (SELECT object_key FROM t))
   OR (ObjectType = 'DATABASE' AND ObjectKey IN (SELECT table_schema FROM t))
   OR ObjectType NOT IN ('TABLE', 'DATABASE')"""
DEDUPE_GRANTS_SQL = "SELECT DISTINCT Principal, ActionType, ObjectType, ObjectKey FROM access_grants"
GRANTS_OF_SQL = "SELECT Principal, ActionType, ObjectType, ObjectKey FROM access_grants WHERE Principal = 'analysts'"
OWNED_TABLES_SQL = ("SELECT DISTINCT Principal, ActionType, ObjectType, ObjectKey FROM access_grants "
                    "WHERE ActionType = 'OWN' AND ObjectType = 'TABLE'")
SCHEMA_GRANTS_SQL = ("SELECT DISTINCT Principal, ActionType, ObjectType, ObjectKey FROM access_grants "
                     "WHERE ObjectType = 'DATABASE' AND ActionType <> 'DENIED_SELECT'")
TABLE_GRANTS_SQL = ("SELECT DISTINCT Principal, ActionType, ObjectType, ObjectKey FROM access_grants "
                    "WHERE ActionType <> 'OWN' AND ObjectType <> 'DATABASE'")
APPROVED_OWNERSHIPS_SQL = f"{OWNED_TABLES_SQL} AND Principal IN {_APPROVED_SQL}"
UNAPPROVED_OWNERS_SQL = ("SELECT table_schema, table_name, table_owner FROM catalog_tables WHERE NOT is_temporary "
                         f"AND (table_owner IS NULL OR table_owner = '' OR table_owner NOT IN {_APPROVED_SQL})")
TABLES_WITHOUT_APPROVED_OWNER_SQL = f"""
SELECT table_schema, table_name, object_key FROM ({_LISTED_SQL})
WHERE object_key NOT IN (SELECT ObjectKey FROM ({APPROVED_OWNERSHIPS_SQL}))"""


def _grant_plan_sql(grants: str, object_clause: str, where: str) -> str:
    return f"""
SELECT DISTINCT ObjectType AS object_type, ObjectKey AS object_key, ActionType AS action, 'analysts' AS principal,
  CASE WHEN ActionType = 'OWN' OR starts_with(ActionType, 'DENIED_') THEN NULL
       ELSE 'GRANT ' || ActionType || {object_clause} || ' TO `analysts`' END AS statement
FROM ({grants}) g WHERE Principal = 'data_stewards' AND {where}"""


def _owner_plan_sql(keys: str) -> str:
    return (f"SELECT DISTINCT 'TABLE' AS object_type, object_key, 'OWN' AS action, 'data_platform' AS principal, "
            f"'ALTER TABLE ' || object_key || ' SET OWNER TO `data_platform`' AS statement FROM ({keys}) k")


_SCHEMA_CLAUSE = "' ON DATABASE `' || replace(ObjectKey, '`', '``') || '`'"
_TABLE_CLAUSE = "' ON ' || ObjectType || ' ' || ObjectKey"
_SCHEMA_WHERE = "ObjectType = 'DATABASE' AND ActionType <> 'DENIED_SELECT'"
_TABLE_WHERE = "ActionType <> 'OWN' AND ObjectType <> 'DATABASE'"
_TRANSFER_KEYS = ("SELECT ObjectKey AS object_key FROM {grants} g WHERE Principal = 'data_stewards' "
                  "AND ActionType = 'OWN' AND ObjectType = 'TABLE'")

PLAN_SCHEMA_GRANTS_SQL = _grant_plan_sql("SELECT * FROM access_grants", _SCHEMA_CLAUSE, _SCHEMA_WHERE)
PLAN_TABLE_GRANTS_SQL = _grant_plan_sql("SELECT * FROM access_grants", _TABLE_CLAUSE, _TABLE_WHERE)
PLAN_OWNER_TRANSFER_SQL = _owner_plan_sql(_TRANSFER_KEYS.format(grants="access_grants"))
PLAN_OWNER_FIX_FROM_GRANTS_SQL = _owner_plan_sql(f"SELECT object_key FROM ({TABLES_WITHOUT_APPROVED_OWNER_SQL})")
PLAN_OWNER_FIX_FROM_METADATA_SQL = _owner_plan_sql(
    f"SELECT {_QUOTED_SQL} AS object_key FROM ({UNAPPROVED_OWNERS_SQL})")
OWNER_REPAIR_FROM_GRANTS_SQL = PLAN_OWNER_FIX_FROM_GRANTS_SQL
OWNER_REPAIR_FROM_METADATA_SQL = PLAN_OWNER_FIX_FROM_METADATA_SQL
OWNER_PLANS_AGREE_SQL = f"""
SELECT coalesce(a.object_key, b.object_key) AS object_key, CASE WHEN a.object_key IS NULL THEN 'metadata'
       ELSE 'grants' END AS plan
FROM (SELECT DISTINCT object_key FROM ({PLAN_OWNER_FIX_FROM_GRANTS_SQL})) a
FULL OUTER JOIN (SELECT DISTINCT object_key FROM ({PLAN_OWNER_FIX_FROM_METADATA_SQL})) b ON a.object_key = b.object_key
WHERE a.object_key IS NULL OR b.object_key IS NULL"""
COPY_GROUP_ACCESS_SQL = (
    _grant_plan_sql(GRANTS_FOR_TABLES_SQL, _SCHEMA_CLAUSE, _SCHEMA_WHERE) + "\nUNION ALL\n"
    + _grant_plan_sql(GRANTS_FOR_TABLES_SQL, _TABLE_CLAUSE, _TABLE_WHERE) + "\nUNION ALL\n"
    + _owner_plan_sql(_TRANSFER_KEYS.format(grants=f"({GRANTS_FOR_TABLES_SQL})"))
)
TABLE_READERS_SQL = f"""
SELECT table_id, table_schema, table_name, principal, CASE min(level) WHEN 0 THEN 'TABLE' WHEN 1 THEN 'DATABASE'
  ELSE 'CATALOG' END AS granted_at
FROM (
  SELECT t.table_id, t.table_schema, t.table_name, g.Principal AS principal, g.ActionType = 'DENIED_SELECT' AS denied,
    CASE g.ObjectType WHEN 'TABLE' THEN 0 WHEN 'DATABASE' THEN 1 ELSE 2 END AS level
  FROM ({_LISTED_SQL}) t JOIN access_grants g ON (g.ObjectType = 'TABLE' AND g.ObjectKey = t.object_key)
    OR (g.ObjectType = 'DATABASE' AND g.ObjectKey = t.table_schema) OR g.ObjectType = 'CATALOG'
  WHERE g.ActionType IN ('SELECT', 'OWN', 'DENIED_SELECT'))
GROUP BY table_id, table_schema, table_name, principal HAVING NOT bool_or(denied)"""
