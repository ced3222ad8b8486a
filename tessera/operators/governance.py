"""Grant classification over catalog snapshots and the change plans built from them.

Plans are tables of ``(object_type, object_key, action, principal,
statement)``: nothing is executed against a catalog.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import qualified_name, quote_ident, quote_ident_text
from tessera.schemas import GRANT_COLUMNS
from tessera.sources.catalog import listed_tables


def dedupe_grants(grants: DataFrame) -> DataFrame:
    """Each distinct grant row once."""
    return grants.select(*GRANT_COLUMNS).dropDuplicates()


def grants_of(grants: DataFrame, principal: str) -> DataFrame:
    """Grants held by one principal, exact match."""
    return grants.where(F.col("Principal") == principal)


def owned_tables(grants: DataFrame) -> DataFrame:
    """Table ownership grants, once each."""
    return dedupe_grants(grants.where((F.col("ActionType") == "OWN") & (F.col("ObjectType") == "TABLE")))


def schema_grants(grants: DataFrame) -> DataFrame:
    """Schema-level grants other than select denials, once each."""
    return dedupe_grants(grants.where((F.col("ObjectType") == "DATABASE") & (F.col("ActionType") != "DENIED_SELECT")))


def table_grants(grants: DataFrame) -> DataFrame:
    """Grants below schema level other than ownership, once each."""
    return dedupe_grants(grants.where((F.col("ActionType") != "OWN") & (F.col("ObjectType") != "DATABASE")))


def approved_ownerships(grants: DataFrame, approved: Sequence[str]) -> DataFrame:
    """Table ownerships held by an approved principal, exact match."""
    return owned_tables(grants).where(F.col("Principal").isin(list(approved)))


def unapproved_owners(tables: DataFrame, approved: Sequence[str]) -> DataFrame:
    """Listed tables whose owner is missing, empty or not approved."""
    owner = F.col("table_owner")
    return (
        listed_tables(tables)
        .where(owner.isNull() | (owner == "") | ~owner.isin(list(approved)))
        .select("table_schema", "table_name", "table_owner")
    )


def table_keys(tables: DataFrame) -> DataFrame:
    """Listed tables with their quoted name as ``object_key``."""
    return listed_tables(tables).select(
        "table_schema", "table_name", qualified_name("table_schema", "table_name", quoted=True).alias("object_key"))


def tables_without_approved_owner(tables: DataFrame, grants: DataFrame, approved: Sequence[str]) -> DataFrame:
    """Listed tables that no approved principal owns according to the grants."""
    owned = approved_ownerships(grants, approved).select(F.col("ObjectKey").alias("object_key"))
    return table_keys(tables).join(owned, "object_key", "left_anti").select("table_schema", "table_name", "object_key")


def grants_for_tables(tables: DataFrame, grants: DataFrame) -> DataFrame:
    """Grant rows visible from the listed tables, repeats kept.

    A table grant is kept when its key is a listed table, a schema grant
    when its schema holds a listed table, and other object kinds always.
    The grants are read once and joined to one small key set of
    ``(ObjectType, ObjectKey)`` pairs (distinct, so no row is repeated by
    the join); adaptive execution broadcasts it when it is small and splits
    a hot key such as a busy schema.
    """
    keys = table_keys(tables)
    key_set = (
        keys.select(F.lit("TABLE").alias("ObjectType"), F.col("object_key").alias("ObjectKey"))
        .unionByName(keys.select(F.lit("DATABASE").alias("ObjectType"), F.col("table_schema").alias("ObjectKey")))
        .distinct()
        .withColumn("_listed", F.lit(True))
    )
    matched = grants.join(key_set, ["ObjectType", "ObjectKey"], "left")
    visible = ~F.col("ObjectType").isin("TABLE", "DATABASE") | F.col("_listed").isNotNull()
    return matched.where(visible).select(*GRANT_COLUMNS)


def _not_a_privilege(action: Column) -> Column:
    return (action == "OWN") | action.startswith("DENIED_")


def _guard(df: DataFrame, principal: str | None) -> DataFrame:
    """An empty principal gives an empty plan."""
    return df.where(F.lit(bool(principal)))


def plan_schema_grants(grants: DataFrame, source: str, target: str) -> DataFrame:
    """A grant to ``target`` for each schema-level grant ``source`` holds."""
    rows = schema_grants(grants_of(grants, source)).select(
        F.col("ObjectType").alias("object_type"), F.col("ObjectKey").alias("object_key"),
        F.col("ActionType").alias("action")).distinct()
    statement = F.concat(F.lit("GRANT "), F.col("action"), F.lit(" ON DATABASE "), quote_ident("object_key"),
                         F.lit(" TO " + quote_ident_text(target or "")))
    return _guard(rows, target).select(
        "object_type", "object_key", "action", F.lit(target).alias("principal"),
        F.when(~_not_a_privilege(F.col("action")), statement).alias("statement"))


def plan_table_grants(grants: DataFrame, source: str, target: str) -> DataFrame:
    """A grant to ``target`` for each table-level grant ``source`` holds."""
    rows = table_grants(grants_of(grants, source)).select(
        F.col("ObjectType").alias("object_type"), F.col("ObjectKey").alias("object_key"),
        F.col("ActionType").alias("action")).distinct()
    statement = F.concat(F.lit("GRANT "), F.col("action"), F.lit(" ON "), F.col("object_type"), F.lit(" "),
                         F.col("object_key"), F.lit(" TO " + quote_ident_text(target or "")))
    return _guard(rows, target).select(
        "object_type", "object_key", "action", F.lit(target).alias("principal"),
        F.when(~_not_a_privilege(F.col("action")), statement).alias("statement"))


def _owner_change(keys: DataFrame, new_owner: str) -> DataFrame:
    statement = F.concat(F.lit("ALTER TABLE "), F.col("object_key"),
                         F.lit(" SET OWNER TO " + quote_ident_text(new_owner or "")))
    return _guard(keys, new_owner).select(
        F.lit("TABLE").alias("object_type"), "object_key", F.lit("OWN").alias("action"),
        F.lit(new_owner).alias("principal"), statement.alias("statement"))


def plan_owner_transfer(grants: DataFrame, source: str, new_owner: str) -> DataFrame:
    """Move every table ``source`` owns to ``new_owner``."""
    keys = owned_tables(grants_of(grants, source)).select(F.col("ObjectKey").alias("object_key")).distinct()
    return _owner_change(keys, new_owner)


def plan_owner_fix_from_grants(tables: DataFrame, grants: DataFrame, approved: Sequence[str],
                               new_owner: str) -> DataFrame:
    """An owner change for each listed table lacking an approved ownership grant."""
    return _owner_change(tables_without_approved_owner(tables, grants, approved).select("object_key"), new_owner)


def plan_owner_fix_from_metadata(tables: DataFrame, approved: Sequence[str], new_owner: str) -> DataFrame:
    """An owner change for each listed table whose owner is unapproved, empty or missing."""
    keys = unapproved_owners(tables, approved).select(
        qualified_name("table_schema", "table_name", quoted=True).alias("object_key"))
    return _owner_change(keys, new_owner)


def copy_group_access(tables: DataFrame, grants: DataFrame, source: str, target: str, new_owner: str) -> DataFrame:
    """Copy ``source``'s schema and table grants to ``target`` and move its tables to ``new_owner``."""
    visible = grants_for_tables(tables, grants)
    return (
        plan_schema_grants(visible, source, target)
        .unionByName(plan_table_grants(visible, source, target))
        .unionByName(plan_owner_transfer(visible, source, new_owner))
    )


def plans_disagree(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """Object keys found in exactly one of two plans, with the plan holding each."""
    a = left.select("object_key").distinct().withColumn("in_left", F.lit(True))
    b = right.select("object_key").distinct().withColumn("in_right", F.lit(True))
    both = a.join(b, "object_key", "full_outer")
    return both.where(F.col("in_left").isNull() | F.col("in_right").isNull()).select(
        "object_key", F.when(F.col("in_left"), F.lit(left_name)).otherwise(F.lit(right_name)).alias("plan"))


# Where a right to read a table can be held, nearest first.
GRANT_LEVELS = ("TABLE", "DATABASE", "CATALOG")
# Parts that the tables below one schema or catalog are dealt into, so that none of them is one task's work.
TABLE_PARTS = 32


def table_readers(tables: DataFrame, grants: DataFrame) -> DataFrame:
    """Who can read each listed table, and the nearest level that says so.

    ``SELECT`` or ``OWN`` on the table, its schema or the catalog lets a
    principal read; ``DENIED_SELECT`` on any of them outweighs all grants.
    """
    kind, part = F.col("ObjectType"), F.pmod(F.xxhash64("table_id"), F.lit(TABLE_PARTS)).cast("int")
    level = lambda n, key, p: F.struct(F.lit(n).alias("level"), key.alias("key"), p.alias("part"))
    places = listed_tables(tables).select("table_id", "table_schema", "table_name", F.inline(F.array(
        level(0, qualified_name("table_schema", "table_name", quoted=True), F.lit(0)),
        level(1, F.col("table_schema"), part),
        level(2, F.lit(""), part))))
    held = (
        grants.where(kind.isin(*GRANT_LEVELS) & F.col("ActionType").isin("SELECT", "OWN", "DENIED_SELECT"))
        .groupBy(F.col("Principal").alias("principal"),
                 (F.array_position(F.lit(list(GRANT_LEVELS)), kind) - 1).cast("int").alias("level"),
                 F.when(kind == "CATALOG", F.lit("")).otherwise(F.col("ObjectKey")).alias("key"))
        .agg(F.bool_or(F.col("ActionType") == "DENIED_SELECT").alias("denied"))
        .withColumn("part", F.explode(F.when(F.col("level") == 0, F.array(F.lit(0)))
                                      .otherwise(F.sequence(F.lit(0), F.lit(TABLE_PARTS - 1)))))
    )
    return (
        places.join(held, ["level", "key", "part"])
        .groupBy("table_id", "table_schema", "table_name", "principal")
        .agg(F.min("level").alias("level"), F.bool_or("denied").alias("denied"))
        .where(~F.col("denied"))
        .select("table_id", "table_schema", "table_name", "principal",
                F.get(F.lit(list(GRANT_LEVELS)), F.col("level")).alias("granted_at"))
    )
