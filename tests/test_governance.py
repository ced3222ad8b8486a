"""Grant classes and change plans on a small catalog built here."""

from __future__ import annotations

from tessera.operators import governance as g

GRANT_SCHEMA = "Principal string, ActionType string, ObjectType string, ObjectKey string"
TABLE_SCHEMA = "table_schema string, table_name string, table_owner string, is_temporary boolean"


def test_grant_classes_and_statements(spark):
    grants = spark.createDataFrame([
        ("src", "OWN", "TABLE", "`s`.`t`"), ("src", "SELECT", "DATABASE", "s"),
        ("src", "SELECT", "TABLE", "`s`.`t`"), ("src", "DENIED_SELECT", "DATABASE", "s"),
        ("src", "OWN", "DATABASE", "s"), ("src", "DENIED_MODIFY", "DATABASE", "s"),
        ("src", "DENIED_SELECT", "TABLE", "`s`.`t`"), ("src", "SELECT", "DATABASE", "s"),
        ("other", "SELECT", "TABLE", "`s`.`t`")], GRANT_SCHEMA)
    schema_plan = {(r.action, r.statement) for r in g.plan_schema_grants(grants, "src", "tgt`x").collect()}
    assert schema_plan == {("SELECT", "GRANT SELECT ON DATABASE `s` TO `tgt``x`"), ("OWN", None),
                           ("DENIED_MODIFY", None)}
    table_plan = {(r.action, r.statement) for r in g.plan_table_grants(grants, "src", "tgt").collect()}
    assert table_plan == {("SELECT", "GRANT SELECT ON TABLE `s`.`t` TO `tgt`"), ("DENIED_SELECT", None)}
    owners = [r.statement for r in g.plan_owner_transfer(grants, "src", "new").collect()]
    assert owners == ["ALTER TABLE `s`.`t` SET OWNER TO `new`"]
    assert g.plan_schema_grants(grants, "src", "").count() == 0
    assert g.plan_owner_transfer(grants, "src", "").count() == 0


def test_unapproved_owners_include_empty_and_null(spark):
    tables = spark.createDataFrame([
        ("s", "a", "grp_0", False), ("s", "b", "user_x", False), ("s", "c", "GRP_0", False),
        ("s", "d", "", False), ("s", "e", None, False), ("", "tmp", None, True),
        ("s", "f", "grp_0 ", False)], TABLE_SCHEMA)
    flagged = sorted(r.table_name for r in g.unapproved_owners(tables, ["grp_0"]).collect())
    assert flagged == ["b", "c", "d", "e", "f"]


def test_owner_plans_agree_on_a_consistent_catalog(spark):
    tables = spark.createDataFrame([("s", "a", "grp_0", False), ("s", "b`q", "user_x", False)], TABLE_SCHEMA)
    grants = spark.createDataFrame([("grp_0", "OWN", "TABLE", "`s`.`a`"), ("user_x", "OWN", "TABLE", "`s`.`b``q`")],
                                   GRANT_SCHEMA)
    from_grants = g.plan_owner_fix_from_grants(tables, grants, ["grp_0"], "grp_0")
    from_meta = g.plan_owner_fix_from_metadata(tables, ["grp_0"], "grp_0")
    assert [r.object_key for r in from_grants.collect()] == ["`s`.`b``q`"]
    assert g.plans_disagree(from_grants, from_meta, "grants", "metadata").count() == 0


def test_grants_for_tables_keeps_schema_grants_only_for_listed_schemas(spark):
    tables = spark.createDataFrame([("s", "a", "x", False), ("", "tmp", None, True)], TABLE_SCHEMA)
    grants = spark.createDataFrame([
        ("p", "SELECT", "TABLE", "`s`.`a`"), ("p", "SELECT", "TABLE", "`s`.`zz`"), ("p", "USAGE", "DATABASE", "s"),
        ("p", "USAGE", "DATABASE", "s"), ("p", "USAGE", "DATABASE", "empty"), ("p", "SELECT", "CATALOG", "c"),
        ("p", "SELECT", "TABLE", "``.`tmp`")], GRANT_SCHEMA)
    kept = sorted(tuple(r) for r in g.grants_for_tables(tables, grants).collect())
    assert kept == [("p", "SELECT", "CATALOG", "c"), ("p", "SELECT", "TABLE", "`s`.`a`"),
                    ("p", "USAGE", "DATABASE", "s"), ("p", "USAGE", "DATABASE", "s")]
