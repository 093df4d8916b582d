"""Tests for lesson models and their build jobs."""

from __future__ import annotations

import pytest

from lessonlake.errors import BuildError
from lessonlake.plans import queries
from lessonlake.plans.build import ERROR, SUCCESS, BuildOptions, BuildResult, Outcome
from lessonlake.plans.incremental import merge_delivery
from lessonlake.plans.lessons import (
    CAFE,
    ORDERS,
    Lesson,
    build_for_tenant,
    build_lesson,
    build_project,
    refresh,
)
from lessonlake.sources.csv_files import read_csv
from lessonlake.sources.tables import EXPORT_COLUMNS, read_table
from lessonlake.sources.warehouse import TABLE, VIEW
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.exports import EXPECTED_SUMMARY, append_line
from tests.faults import inject_task_failure, stopped_at


def get_relation_definitions(schema):
    return {name: schema.definition(name) for name in schema.relations()}


def changed(before, schema):
    return {
        name
        for name, definition in get_relation_definitions(schema).items()
        if definition != before.get(name)
    }


def test_project_build_preserves_known_quirks_of_both_lessons(schema, csv_root):
    report_df = build_project(schema, str(csv_root)).report()
    assert {row.status for row in report_df.collect()} == {"success"} and len(
        schema.relations()
    ) == 12
    assert_rows_equal(schema.read("sales_summary"), EXPECTED_SUMMARY)
    assert_rows_equal(
        schema.read("fact_sales"),
        [(1, "york", 2, 2.0, 2.0), (1, "bath", 1, 4.5, 4.5), (9, "york", 1, 1.0, 1.0)],
    )
    assert_rows_equal(
        schema.read("dim_customers").select("customer_id", "total_spent"),
        [(1, 6.5), (2, None), (3, None)],
    )


def test_report_reads_table_row_counts_from_parquet_footers(spark, schema, monkeypatch):
    df = spark.sql(
        "VALUES (1, 'a'), (1, 'a'), (NULL, NULL) AS odd(id, label)"
    ).repartition(2)
    schema.replace_tables({"odd": df, "empty": df.filter("id < 0")})
    schema.replace_view(
        "filled", f"SELECT * FROM {schema.qualify('odd')} WHERE id IS NOT NULL"
    )
    outcomes = [
        Outcome("odd", TABLE, SUCCESS),
        Outcome("empty", TABLE, SUCCESS),
        Outcome("filled", VIEW, SUCCESS),
    ]
    failed = Outcome("broken", TABLE, ERROR, 2, "no input")
    plans = []
    original_collect = type(df).collect

    def record_plan_and_collect(self):
        plans.append(self._jdf.queryExecution().sparkPlan().toString())
        return original_collect(self)

    monkeypatch.setattr(type(df), "collect", record_plan_and_collect)
    report_df = (
        BuildResult(schema, [*outcomes, failed])
        .report()
        .select("relation_name", "row_count")
    )
    assert_rows_equal(
        report_df, [("odd", 3), ("empty", 0), ("filled", 2), ("broken", None)]
    )
    scans = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "FileScan" in line or "BatchScan" in line
    ]
    assert len(scans) == 3 and sum("count(*)" in scan for scan in scans) == 2
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"
    assert_rows_equal(
        BuildResult(schema, [failed]).report(),
        [("broken", TABLE, ERROR, 2, "no input", None)],
    )
    assert BuildResult(schema, []).report().isEmpty()


def test_refresh_rebuilds_only_selected_models(schema, csv_root):
    build_lesson(schema, CAFE, str(csv_root / "cafe"))
    before = get_relation_definitions(schema)
    refresh(schema, CAFE, ["stg_cafe_orders"])
    assert changed(before, schema) == {"stg_cafe_orders"}

    result = refresh(
        schema, CAFE, ["fact_sales", "raw_cafe_orders"], with_children=True
    )
    assert result.built == [
        "raw_cafe_orders",
        "stg_cafe_orders",
        "fact_sales",
        "dim_customers",
    ]
    assert changed(before, schema) == set(result.built)
    with pytest.raises(BuildError, match="No such model: typo"):
        refresh(schema, CAFE, ["typo"])


def test_invalid_date_becomes_null_and_is_reported(warehouse, schema, csv_root, caplog):
    append_line(
        csv_root / "orders" / "raw_orders.csv", "9,Eve,9,2025-02-30,1,completed"
    )
    audit_schema = warehouse.schema("audit").create()
    build_lesson(
        schema, ORDERS, str(csv_root / "orders"), BuildOptions(audit=audit_schema)
    )
    assert_rows_equal(
        schema.read("refined_orders").filter("order_date IS NULL").select("order_id"),
        [(9,)],
    )
    assert_rows_equal(
        audit_schema.read("staging_orders_unreadable_dates").select(
            "order_id", "order_date"
        ),
        [(9, "2025-02-30")],
    )
    assert "order_date, such as '2025-02-30'" in caplog.text


def test_strict_build_fails_model_with_invalid_date_and_skips_only_downstream(
    schema, csv_root, caplog
):
    strict_options = BuildOptions(strict=True)
    csv_dir = str(csv_root / "cafe")
    build_lesson(schema, CAFE, csv_dir, strict_options)
    before = get_relation_definitions(schema)
    append_line(csv_root / "cafe" / "cafe_orders.csv", "6,1,n/a,York,1.0,completed")

    result = refresh(schema, CAFE, csv_folder=csv_dir, options=strict_options)
    unsuccessful_df = (
        result.report()
        .filter("status != 'success'")
        .select("relation_name", "status", "bad_rows", "row_count")
    )
    assert_rows_equal(
        unsuccessful_df,
        [
            ("stg_cafe_orders", "error", 1, None),
            ("fact_sales", "skipped", 0, None),
            ("dim_customers", "skipped", 0, None),
        ],
    )
    assert (
        changed(before, schema) == set(result.built)
        and "stg_cafe_customers" in result.built
    )
    assert "order_date, such as 'n/a'" in caplog.text


def test_malformed_seed_fails_project_after_other_lesson_is_built(schema, csv_root):
    # Append a synthetic malformed line.
    append_line(csv_root / "cafe" / "cafe_orders.csv", "a line cut short for the test")
    with pytest.raises(BuildError, match="cafe_orders"):
        build_project(schema, str(csv_root))
    assert (
        "sales_summary" in schema.relations() and "fact_sales" not in schema.relations()
    )


def test_interrupted_run_resumes_unless_full_refresh(schema, restart, csv_root):
    with stopped_at("sales_summary"):
        build_project(schema, str(csv_root), [ORDERS], BuildOptions(run_id="monday"))

    resumed_schema = restart().schema("main")
    before = get_relation_definitions(resumed_schema)
    build_project(
        resumed_schema, str(csv_root), [ORDERS], BuildOptions(run_id="monday")
    )
    assert changed(before, resumed_schema) == {"sales_summary"}
    build_project(
        resumed_schema,
        str(csv_root),
        [ORDERS],
        BuildOptions(run_id="monday", full_refresh=True),
    )
    assert changed(before, resumed_schema) == {
        "raw_orders",
        "refined_orders",
        "sales_summary",
    }
    assert_rows_equal(resumed_schema.read("sales_summary"), EXPECTED_SUMMARY)


def test_full_refresh_replaces_stale_relations(spark, schema, csv_root):
    schema.replace_table("staging_orders", spark.range(3))
    schema.replace_view("refined_orders", "SELECT 'outdated' AS status")
    build_lesson(
        schema, ORDERS, str(csv_root / "orders"), BuildOptions(full_refresh=True)
    )
    assert schema.relations() == {
        "raw_orders": TABLE,
        "refined_orders": TABLE,
        "sales_summary": TABLE,
        "staging_orders": VIEW,
    }
    assert "status" not in schema.read("refined_orders").columns


def test_tenant_builds_are_isolated(spark, warehouse, csv_root):
    orders_df = read_csv(
        spark, str(csv_root / "orders" / "raw_orders.csv"), EXPORT_COLUMNS["raw_orders"]
    )
    first_schema = build_for_tenant(
        warehouse, "first", ORDERS, {"raw_orders": orders_df}
    ).schema
    second_schema = build_for_tenant(
        warehouse, "second", ORDERS, {"raw_orders": orders_df.filter("customer_id = 2")}
    ).schema
    assert_rows_equal(first_schema.read("sales_summary"), EXPECTED_SUMMARY)
    assert_rows_equal(second_schema.read("sales_summary"), [(2, "Raj", 0, 7)])


def test_builds_lesson_from_folder_of_sql_files(spark, schema, tmp_path):
    contents = {
        "visits.csv": "day,people\n2025-01-01,2\n2025-01-01,3\n",
        "busy.sql": "{{ config(materialized = \"view\") }}\nwith v as (from {{ref('visits')}}) select * from v",
        "a_total.sql": 'select cast(day as date) as day, sum(people) as people from {{ ref("busy") }} group by 1;\n',
        "harmful.sql": "drop table {{ ref('visits') }}",
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    result = refresh(
        schema, Lesson.from_folder(spark, str(tmp_path)), csv_folder=str(tmp_path)
    )
    assert result.built == ["visits", "busy", "a_total"]
    assert schema.relations() == {"a_total": TABLE, "busy": VIEW, "visits": TABLE}
    assert schema.read("a_total").first().people == 5


def test_rejects_cyclic_model_dependencies(schema):
    with pytest.raises(BuildError, match="cycle"):
        refresh(
            schema,
            ORDERS.with_edits(
                {"staging_orders": "select * from {{ ref('sales_summary') }}"}
            ),
        )


def test_merge_delivery_is_idempotent_across_failures_and_restarts(
    spark, schema, restart, awkward_dir
):
    orders_df = read_table(spark, awkward_dir, "raw_orders")
    early_df = orders_df.filter("order_date < '2024-07'")
    late_df = orders_df.filter("order_date >= '2024-07' OR order_date IS NULL")
    merge_delivery(schema, "early", early_df)
    with stopped_at("sales_summary"):
        merge_delivery(schema, "late", late_df)
    with stopped_at("sales_summary", after=True):
        merge_delivery(restart().schema("main"), "late", late_df)
    summary_df = merge_delivery(
        restart().schema("main"), "late", inject_task_failure(late_df)
    )
    assert_rows_equal(
        summary_df, collect_sorted_rows(queries.sales_summary(spark, awkward_dir))
    )
