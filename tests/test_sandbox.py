"""Test per-learner sandbox schemas: model edits, runs, ad hoc SQL and charts."""

from __future__ import annotations

from datetime import datetime

import pytest

from lessonlake.errors import BuildError, QueryError
from lessonlake.plans.build import discover_seeds
from lessonlake.plans.lessons import ORDERS
from lessonlake.plans.model import SqlModel
from lessonlake.sandbox import queries
from lessonlake.sandbox.adhoc import build_chart_points, run_sql, run_tenant_sql
from lessonlake.sandbox.rebuilds import compile_all_models, run_compiled
from lessonlake.sandbox.workspace import Sandbox
from lessonlake.session import create_literal_df
from lessonlake.sources.tables import register_external_tables, read_table, read_tables
from lessonlake.store.layouts import ACCOUNTS
from lessonlake.store.writes import STORE_SCHEMA, Store
from tests.awkward import write_tables
from tests.compare import assert_rows_equal, expected_rows
from tests.exports import EXPECTED_SUMMARY

NOON = datetime(2025, 6, 1, 12)
STATUS_FILTER_SQL = (
    "SELECT * EXCEPT (status) FROM {{ ref('staging_orders') }} WHERE status = '%s'"
)


def test_only_successful_actions_are_scored(warehouse, csv_root):
    sandbox = Sandbox(warehouse, "ann", ORDERS, clock=lambda: NOON)
    sandbox.open()
    assert not sandbox.validate()
    sandbox.run(
        ["staging_orders"], with_children=True, csv_folder=str(csv_root / "orders")
    )
    with pytest.raises(QueryError, match="CAST_INVALID_INPUT"):
        sandbox.query("SELECT int(customer_name) FROM sales_summary")
    assert_rows_equal(
        sandbox.query("SELECT sum(total_spent), count(*) FROM sales_summary;"),
        [(62, 3)],
    )
    assert sandbox.validate()

    steps = [
        "sandbox_initialized",
        "models_executed",
        "query_executed",
        "lesson_completed",
    ]
    assert_rows_equal(
        sandbox.progress(),
        [("ann", "orders", 95, steps, ["staging_orders"], 1, NOON, True)],
    )
    assert len(sandbox.schema.relations()) == 4


def test_model_edit_persists_across_restart_and_can_be_reset(
    warehouse, restart, csv_root
):
    Sandbox(warehouse, "ann", ORDERS).save_model(
        "refined_orders", STATUS_FILTER_SQL % "pending"
    )
    sandbox = Sandbox(restart(), "ann", ORDERS)
    sandbox.run(csv_folder=str(csv_root / "orders"))
    assert_rows_equal(sandbox.schema.read("sales_summary"), [(3, "Kim", 1, 9)])
    assert Sandbox(restart(), "raj", ORDERS).edited_lesson() == ORDERS

    sandbox.save_model("refined_orders", STATUS_FILTER_SQL % "completed")
    sandbox.run(["refined_orders"], with_children=True)
    assert_rows_equal(sandbox.schema.read("sales_summary"), EXPECTED_SUMMARY)
    sandbox.reset_model("refined_orders")
    assert sandbox.edited_lesson() == ORDERS


def test_unqualified_names_resolve_to_tenant_schema_without_changing_current_database(
    spark, warehouse
):
    for tenant, row_count in (("ann", 3), ("raj", 0)):
        warehouse.tenant(tenant).create().replace_table(
            "numbers", spark.range(row_count)
        )
    spark.range(99).createOrReplaceTempView("numbers")
    assert [
        run_tenant_sql(warehouse, tenant, "TABLE numbers").count()
        for tenant in ("ann", "raj")
    ] == [3, 0]
    assert (
        run_tenant_sql(warehouse, "ann", "SELECT current_timezone()").first()[0]
        == "America/New_York"
    )

    for tenant, statement in (
        ("ann", "SELEC 1"),
        ("ann", "SELECT absent FROM numbers"),
        ("nobody", "SELECT 1"),
    ):
        with pytest.raises(QueryError) as exc_info:
            run_tenant_sql(warehouse, tenant, statement)
        assert "\n" not in str(exc_info.value)
    assert spark.catalog.currentDatabase() == "default"


def test_run_sql_can_create_modify_and_drop_relations(spark, schema):
    schema.replace_table("numbers", spark.range(2)).count()
    run_sql(schema, "CREATE TABLE doubled AS SELECT 2 * id AS id FROM numbers")
    run_sql(schema, "INSERT INTO numbers VALUES (7)")
    assert_rows_equal(
        run_sql(schema, "TABLE numbers EXCEPT TABLE doubled"), [(1,), (7,)]
    )
    assert schema.read("numbers").count() == 3
    run_sql(schema, "DROP TABLE numbers")
    assert list(schema.relations()) == ["doubled"]
    assert schema.replace_table("numbers", spark.range(1)).count() == 1


def test_ddl_changes_persist_across_restart(spark, schema, restart):
    schema.replace_table("numbers", spark.range(3))
    run_sql(
        schema,
        "CREATE TABLE parts PARTITIONED BY (odd) AS SELECT id, id % 2 AS odd FROM numbers",
    )
    run_sql(schema, "CREATE VIEW odds AS SELECT id FROM parts WHERE odd = 1")
    run_sql(schema, "DROP TABLE numbers")

    restarted_schema = restart().schema("main")
    assert restarted_schema.relations() == {"odds": "view", "parts": "table"}
    run_sql(restarted_schema, "INSERT INTO parts VALUES (5, 1)")
    assert_rows_equal(restart().schema("main").read("odds"), [(1,), (5,)])
    assert not any("managed" in path for path in restarted_schema.unused_paths())

    run_sql(restarted_schema, "DROP TABLE parts")
    run_sql(restarted_schema, "CREATE TABLE parts AS SELECT 7L AS id, 1 AS odd")
    assert_rows_equal(restart().schema("main").read("odds"), [(7,)])
    for statement in ("CREATE SCHEMA other", "CREATE VIEW _hidden AS SELECT 1 AS one"):
        with pytest.raises(QueryError, match="Only tables and views|would be lost"):
            run_sql(restarted_schema, statement)


def test_external_tables_are_zero_copy_and_read_only(spark, schema, tmp_path):
    data_dir = write_tables(
        tmp_path, {"raw_orders": [(1, "Ann", 1, "2025-01-01", 5, "completed")]}
    )
    register_external_tables(schema, data_dir, "raw_orders")
    assert (
        schema.read("raw_orders").inputFiles()
        == read_table(spark, data_dir, "raw_orders").inputFiles()
    )
    with pytest.raises(QueryError):
        run_sql(schema, "INSERT OVERWRITE raw_orders VALUES (2, '', 2, '', 2, '')")
    run_sql(schema, "DROP VIEW raw_orders")
    assert_rows_equal(
        read_table(spark, data_dir, "raw_orders").select("order_id"), [(1,)]
    )


def test_concurrent_learners_use_their_own_schemas(spark, restart):
    # The account is synthetic test data.
    account_df = create_literal_df(
        spark, [("ann", "made-up", "made-up", "team_a", None)], ACCOUNTS.ddl()
    )
    Store(restart().schema(STORE_SCHEMA)).load({ACCOUNTS.name: account_df})
    ann = Sandbox(restart(), "ann", ORDERS)
    raj = Sandbox(restart(), "raj", ORDERS)
    for sandbox in (ann, raj):
        sandbox.open()
    assert_rows_equal(ann.query("SELECT NULL AS same, 1 AS same"), [(None, 1)])
    assert ann.schema.name == "team_a" and raj.schema.name.startswith("learner_")
    progress_df = restart().schema(STORE_SCHEMA).read("learner_progress")
    assert_rows_equal(
        progress_df.select("username", "lesson_progress"), [("ann", 30), ("raj", 20)]
    )


def test_model_sql_allows_whitespace_in_refs_and_trailing_comment(spark, schema):
    schema.replace_table("src", spark.range(1))
    SqlModel(
        "spaced", "select id, ';-- kept' as note from {{ ref( 'src' ) }}; -- that's all"
    ).store(schema)
    assert_rows_equal(schema.read("spaced"), [(0, ";-- kept")])


def test_shared_schema_is_flagged_and_blocks_build(spark, warehouse, tmp_path):
    # The accounts are synthetic test data.
    schema_by_user = {"ann": "shared", "raj": "shared", "kim": "alone"}
    tables = {
        "user_accounts": [
            (username, "made-up", "made-up", schema, None)
            for username, schema in schema_by_user.items()
        ],
        "model_edits": [
            (username, "intro", "base", "select 2 as two", None)
            for username in ("ann", "kim")
        ],
        "lesson_models": [("base", "intro", "base", "select 1 as one")],
        "lessons": [("intro", "Intro", 1, [], None)],
    }
    compiled_df = compile_all_models(
        warehouse, *read_tables(spark, write_tables(tmp_path, tables), *tables)
    )
    assert_rows_equal(
        compiled_df.select("username", "shares_schema"), [("ann", True), ("kim", False)]
    )
    with pytest.raises(BuildError, match="shares the schema"):
        run_compiled(warehouse, "ann", "intro", [])


def test_chart_axis_role_is_inferred_from_column_type(spark):
    result_df = spark.sql("SELECT '7' AS label, DATE '2025-01-01' AS `a.day`, 3 AS x")
    points_df = build_chart_points(result_df, x="a.day", y="label")
    assert points_df.columns == ["x", "tooltip_x", "y", "x_role", "y_role"]
    assert points_df.first()[1:] == (3, "7", "quantitative", "nominal")
    with pytest.raises(ValueError, match="two columns"):
        build_chart_points(result_df.select("x"), "x", "x")
    with pytest.raises(ValueError, match="exactly one"):
        build_chart_points(result_df, "x", "absent")


def test_rebuild_uses_per_learner_model_edits(spark, warehouse, tmp_path):
    default_models = {
        "base": "{{ config(materialized='view') }} select * from {{ ref('drops') }}",
        "total": "select sum(units) as units from {{ ref('base') }};",
        "side": "select count(*) as size from {{ ref('drops') }}",
    }
    edits = {
        ("ann", "base"): 'select * from {{ref("drops")}} where units > 1',
        ("raj", "base"): "-- to do",
        ("kim", "base"): "selec * from {{ ref('drops') }}",
        ("gone", "base"): "select 1",
    }
    # The accounts and the invalid SQL are synthetic test data.
    data_dir = write_tables(
        tmp_path,
        {
            "user_accounts": [
                (username, "made-up", "made-up", f"learner_{username}", None)
                for username in ("ann", "raj", "kim")
            ],
            "lessons": [("intro", "Intro", 2, ["drops"], None)],
            "lesson_models": [
                (model_name, "intro", model_name, sql)
                for model_name, sql in default_models.items()
            ],
            "model_edits": [
                (username, "intro", model_name, sql, None)
                for (username, model_name), sql in edits.items()
            ],
        },
    )
    (tmp_path / "drops.csv").write_text("units\n1\n2\n3\n")
    compiled_df = compile_all_models(
        warehouse,
        *read_tables(
            spark, data_dir, "user_accounts", "model_edits", "lesson_models", "lessons"
        ),
    )
    assert compiled_df.count() == 9

    def run_and_get_statuses(username):
        build_result = run_compiled(
            warehouse, username, "intro", discover_seeds(spark, data_dir)
        )
        return {outcome.name: outcome.status for outcome in build_result.outcomes}

    assert set(run_and_get_statuses("ann").values()) == {"success"}
    assert_rows_equal(warehouse.schema("learner_ann").read("total"), [(5,)])
    assert run_and_get_statuses("raj") == {
        "drops": "success",
        "side": "success",
        "base": "error",
        "total": "error",
    }
    assert run_and_get_statuses("kim") == {
        "drops": "success",
        "side": "success",
        "base": "error",
        "total": "skipped",
    }


def test_projects_are_compiled_for_every_account(spark, awkward_dir):
    usernames = {
        username
        for (username,) in read_table(spark, awkward_dir, "user_accounts")
        .select("username")
        .collect()
    }
    expected_levels = {
        row[:3]: row[3:]
        for row in expected_rows(awkward_dir, queries.model_build_levels)
        if row[0] in usernames
    }
    compiled_models = {
        row[:3]: row
        for row in queries.compile_learner_models(spark, awkward_dir).collect()
    }
    assert compiled_models.keys() == expected_levels.keys()
    for key, row in compiled_models.items():
        assert (row.status, row.build_level) == expected_levels[key] or (
            row.status,
            expected_levels[key][0],
        ) == ("empty_text", "ready")
        assert (
            row.compiled_sql is not None and "{{" not in row.compiled_sql
        ) or row.status != "ready"
