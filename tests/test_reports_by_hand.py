"""Test reports on a small synthetic dataset against hand-computed results rather than a reference query."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from lessonlake.cli import named_queries
from tests.awkward import write_tables
from tests.compare import assert_rows_equal

NOON = datetime(2025, 6, 1, 12)
LATER = NOON + timedelta(microseconds=500_000)
NEXT_DAY = NOON + timedelta(days=1)
ANSWERS = (
    '{"q1": {"correct": true}, "q2": {"correct": "true"}, "other": {"correct": true}}'
)

TABLES = {
    "user_accounts": [
        ("ann", "made-up", "made-up", "a", NOON),
        ("raj", "made-up", "made-up", "r", None),
    ],
    "lessons": [
        ("sql", "★ Plain  SQL", 1, [], [("q1", 3), ("q2", 4), ("q3", None)]),
        ("art", "Art", 1, [], None),
    ],
    "lesson_models": [
        ("a.sql", "sql", "a", "select 1"),
        ("b.sql", "sql", "b", "select 2"),
    ],
    "learner_progress": [
        ("ann", "sql", 40, '["x", "x"]', "{}", None, LATER),
        ("ann", "retired", None, None, '["m"]', 2, None),
        ("anna", "sql", 0, "", "[]", 0, NOON),
    ],
    "user_sessions": [("t", '{"username": "\\u0061nna"}', NEXT_DAY), ("u", "[]", NOON)],
    "model_edits": [
        ("ann", "sql", "a", "", NOON),
        ("ann", "sql", "uncatalogued", "select 9", NOON),
        ("anna", "sql", "a", "select\n1", None),
        ("raj", "sql", "a", "SELECT 1", None),
    ],
    "learner_activity": [
        (seq, NOON, "ann", "sql", "init", None, None) for seq in (1, 2)
    ],
    "storage_calls": [
        (1, NOON, "get", "progress:ann:sql", None),
        (2, NOON, "get", "user:Ann", None),
        (3, NOON, "list", "progress:ann::", None),
        (3, NOON, "list", "progress:ann::", None),
        (4, NOON, "set", "progress:ann:sql", '{"quiz_score": 5}'),
        (5, NOON, "set", "progress:ann:sql", f'{{"quiz_answers": {ANSWERS}}}'),
        (6, NOON, "set", "progress:raj:art", '{"quiz_score": 9}'),
        (7, NEXT_DAY, "get", "session:u", None),
        (8, LATER, "set", "session:u", "{}"),
        (9, NEXT_DAY, "get", "session:u", None),
        (10, NOON, "delete", "session:u", None),
        (11, NOON, "get", "session:u", None),
    ],
    "cafe_customers": [
        (1, "Ann", "north", "2024-01-31", 0),
        (2, "Raj", "north", "2024-03-01", 0),
        (2, "Raj", "north", "2024-01-05", 0),
    ],
    "cafe_orders": [
        (1, 1, "2024-01-31", "Pier", 10.0, "completed"),
        (2, 2, "2024-02-06", "PIER", 20.0, "completed"),
        (3, 1, "2024-02-07", "pier", 10.0, "completed"),
        (4, 9, "2024-02-07", "pier", 5.0, "completed"),
        (5, None, "2024-02-30", "pier", 5.0, "completed"),
        (6, 1, "2024-02-07", "pier", None, "completed"),
        (7, 1, "2024-03-01", "pier", 0.125, " Completed"),
        (8, 1, "2024-03-01", None, 1.0, None),
    ],
    "raw_orders": [
        (1, "Ann", 1, None, 5, "completed"),
        (2, "Ann", 1, None, 6, "COMPLETED"),
        (3, "ANN", 1, None, 20, "completed"),
        (4, None, 2, None, 1, "completed"),
        (5, "Raj", 2, None, 2, "completed"),
        (6, "Kim", 3, None, 1, "completed"),
        (7, "Kym", 3, None, 1, "pending"),
    ],
}

EXPECTED = {
    "learner_dashboard": [
        ("ann", "sql", 40, 2, 0, 0, "2025-06-01 12:00:00", "2025-06-01", True),
        ("ann", "art", 0, 0, 0, 0, None, "2025-06-01", True),
        ("raj", "sql", 0, 0, 0, 0, None, "N/A", False),
        ("raj", "art", 0, 0, 0, 0, None, "N/A", False),
    ],
    "lessons_by_progress": [
        ("ann", "sql", 40, 1, "Plain  SQL", "★", "Plain"),
        ("ann", "art", 0, 2, "Art", "Art", None),
    ],
    "progress_map": [
        (
            "ann",
            2,
            True,
            [
                ("retired", None, [], ["m"], 2, None),
                ("sql", 40, ["x", "x"], [], None, LATER),
            ],
        ),
        ("anna", 1, False, [("sql", 0, [], [], 0, NOON)]),
    ],
    "quiz_summary": [("ann", "sql", 7, 0, 2), ("raj", "art", 0, 9, 0)],
    "lookup_by_key": [
        (1, True, '["x", "x"]', "2025-06-01 12:00:00.5"),
        (2, False, None, None),
        *[(seq, True, "[]", "2025-06-01 12:00:00") for seq in (7, 9, 11)],
    ],
    "list_progress_keys": [(3, "progress:ann:sql"), (3, "progress:ann:retired")],
    "store_orphans": [("anna", 1, 1, 1, NEXT_DAY)],
    "session_checks_at_call_time": [
        (7, "u", NOON, "expired"),
        (9, "u", LATER, "live"),
        (11, "u", None, "absent"),
    ],
    "restore_sandbox_models": [
        ("ann", "sql", "a", "", True, 1),
        ("ann", "sql", "b", "select 2", False, 1),
    ],
    "model_edit_divergence": [
        ("sql", "a", 3, 0, 1, 1, 1, 1),
        ("sql", "b", 0, 0, 0, 0, 0, 0),
    ],
    "store_daily_sales": [
        ("pier", date(2024, 1, 31), 1, 1, 10.0, 10.0),
        ("pier", date(2024, 2, 6), 1, 1, 20.0, 30.0),
        ("pier", date(2024, 2, 7), 3, 2, 15.0, 35.0),
    ],
    "top_customers_per_store": [
        ("pier", 1, 1, Decimal("20.00"), 0.4),
        ("pier", 2, 2, Decimal("20.00"), 0.4),
    ],
    "revenue_reconciliation": [
        ("pier", "counted_once", 2, Decimal("20.00")),
        ("pier", "repeated_customer", 1, Decimal("20.00")),
        ("pier", "unknown_customer", 1, Decimal("5.00")),
        ("pier", "no_customer", 1, Decimal("5.00")),
        ("pier", "no_amount", 1, None),
        ("pier", "status_spelling", 1, Decimal("0.13")),
        (None, "not_completed", 1, Decimal("1.00")),
    ],
    "loyalty_cohort_retention": [
        (date(2024, 1, 1), 0, 2, 1, 0.5),
        (date(2024, 1, 1), 1, 2, 2, 1.0),
    ],
    "customer_name_conflicts": [(1, 2, "Ann", 31, 20), (2, 2, "Raj", 3, 1)],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("by_hand"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_result(spark, data_dir, name):
    assert_rows_equal(named_queries()[name](spark, data_dir), EXPECTED[name])
