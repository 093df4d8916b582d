"""Test data quality checks, schema audits and profiling."""

from __future__ import annotations

import pytest

from lessonlake.plans.lessons import ORDERS, build_lesson
from lessonlake.quality import queries
from lessonlake.quality.audit import audit_schema, check_lesson_completion
from lessonlake.quality.checks import (
    NOT_NULL,
    UNIQUE,
    Check,
    check_row_counts,
    row_count_subquery,
    run_checks,
)
from lessonlake.quality.profiles import profile_result
from lessonlake.session import create_literal_df
from tests.compare import assert_rows_equal, run_duckdb


def test_orders_lesson_checks_and_audit(schema, csv_root):
    build_lesson(schema, ORDERS, str(csv_root / "orders"))
    check_results_df = run_checks(schema, ORDERS.checks).select(
        "check_no", "status", "failures"
    )
    assert_rows_equal(
        check_results_df,
        [(1, "fail", 1), (2, "fail", 1), (3, "error", None), (4, "pass", 0)],
    )

    expected_counts = {
        "refined_orders": 4,
        "staging_orders": row_count_subquery(schema.read("raw_orders")),
        "unbuilt": 0,
    }
    assert_rows_equal(
        check_row_counts(schema, expected_counts),
        [
            ("refined_orders", 4, 4, True),
            ("staging_orders", 6, 5, False),
            ("unbuilt", 0, None, False),
        ],
    )
    assert_rows_equal(
        audit_schema(schema),
        [
            ("raw_orders", 1, "table", 6, 6),
            ("refined_orders", 2, "table", 5, 4),
            ("sales_summary", 3, "table", 4, 3),
            ("staging_orders", 4, "view", 6, 5),
        ],
    )


def test_read_error_in_one_check_does_not_abort_others(spark, schema):
    schema.replace_table("empty", spark.range(0))
    schema.replace_view(
        "broken", "SELECT cast(concat('x', id) AS int) AS id FROM range(3)"
    )
    checks = [
        Check("broken", "id", UNIQUE),
        Check("absent", "id", NOT_NULL),
        Check("empty", "id", UNIQUE),
    ]
    assert_rows_equal(
        run_checks(schema, checks).select("model_name", "status"),
        [("broken", "error"), ("absent", "error"), ("empty", "pass")],
    )
    with pytest.raises(ValueError, match="one of"):
        Check("empty", "id", "positive")


def test_missing_schema_fails_completion_check_even_with_zero_minimum(
    spark, warehouse, schema
):
    lessons_df = create_literal_df(
        spark, [("free", 0), ("usual", 2)], "lesson_id string, expected_min int"
    )
    assert_rows_equal(
        check_lesson_completion(
            {"absent": warehouse.tenant("absent"), "fresh": schema}, lessons_df
        ),
        [
            ("absent", "free", None, 0, False),
            ("absent", "usual", None, 2, False),
            ("fresh", "free", 0, 0, True),
            ("fresh", "usual", 0, 2, False),
        ],
    )
    assert audit_schema(schema).isEmpty()


def test_profile_result_supports_arbitrary_schemas(spark):
    result_df = spark.sql(
        "SELECT 'é' AS a, 1L AS a, array(1, NULL, 3) AS `b.c`, map('key', struct(true, 'xy')), NULL"
    )
    size_bytes = 2 + 8 + 2 * 4 + (3 + 1 + 2)
    assert_rows_equal(
        profile_result(result_df), [(1, 5, size_bytes, size_bytes / 1024)]
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_column_profiles_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    profiles = queries.approx_column_profile(spark, data_dir).collect()
    assert len(profiles) == 17
    for table, column, row_count, null_count, approx_distinct in profiles:
        _, [(expected_row_count, non_null_count, exact_distinct)] = run_duckdb(
            data_dir,
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}",
        )
        assert (row_count, null_count) == (
            expected_row_count,
            expected_row_count - non_null_count,
        )
        assert approx_distinct == pytest.approx(exact_distinct, rel=0.05)
