"""End-to-end CLI tests, from argument parsing to exit status."""

from __future__ import annotations

import json
import shutil
import uuid
from datetime import datetime

import pytest

from lessonlake.cli import main
from lessonlake.progress import queries as progress
from lessonlake.sales import queries as sales
from lessonlake.sources.tables import table_path
from lessonlake.store import queries as store
from tests.awkward import write_tables
from tests.compare import assert_rows_equal, expected_rows
from tests.exports import EXPECTED_SUMMARY, append_line


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command for a tenant unique to the test."""
    common_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--tenant",
        uuid.uuid4().hex,
    ]
    return lambda *args: main([*map(str, args), *common_args])


def test_build_query_and_check_commands(spark, run, csv_root, tmp_path, capsys):
    assert run("build", csv_root, "--lesson", "orders") == 0
    assert run("sql", "TABLE sales_summary", "--output", tmp_path / "summary") == 0
    assert_rows_equal(spark.read.parquet(str(tmp_path / "summary")), EXPECTED_SUMMARY)
    assert run("seed", csv_root, "cafe") == run("audit") == 0
    assert "cafe_customers" in capsys.readouterr().out

    assert (
        run(
            "check",
            "sales_summary.total_spent.not_null",
            "cafe_customers.customer_id.unique",
        )
        == 0
    )
    assert run("check", "orders") == run("sql", "TABLE absent") == 1
    append_line(csv_root / "orders" / "raw_orders.csv", "9,Eve,9,n/a,1,completed")
    assert (
        run(
            "refresh",
            "orders",
            "--strict",
            "--csv",
            csv_root / "orders",
            "--select",
            "staging_orders",
        )
        == 1
    )
    assert "unreadable order_date" in capsys.readouterr().err


def test_read_commands_return_data_ingested_by_stream(spark, run, tmp_path):
    # Synthetic test account.
    account = {
        "username": "ann",
        "password_hash": "x",
        "email": "a@mail.example",
        "schema": "s",
        "created_at": None,
    }
    payloads = {
        "user:ann": account,
        "session:t": {"username": "ann"},
        "progress:ann:intro": {"lesson_progress": 40},
    }
    calls = [
        (seq, datetime(2025, 6, 1), "set", key, json.dumps(payloads[key]))
        for seq, key in enumerate(payloads)
    ]
    write_tables(
        tmp_path, {"storage_calls": calls, "lessons": [("intro", "Intro", 1, [], None)]}
    )
    (tmp_path / "inbox").mkdir()
    shutil.copy(table_path(tmp_path, "storage_calls"), tmp_path / "inbox")
    assert run("stream", "storage-calls", tmp_path / "inbox") == 0

    def run_and_read(command, *args):
        assert run(command, *args, "--output", tmp_path / command) == 0
        return spark.read.parquet(str(tmp_path / command))

    assert_rows_equal(
        run_and_read("get", "user:ann", "user:raj"),
        [("user:ann", 1, "a@mail.example"), ("user:raj", 0, None)],
    )
    assert_rows_equal(
        run_and_read("list", "progress:ann:"), [("progress:ann:", 1, "intro")]
    )
    assert_rows_equal(
        run_and_read("sessions", "--as-of", "2025-06-01"),
        [("t", "ann", "restored", "a@mail.example", "s", 0)],
    )
    assert_rows_equal(
        run_and_read("dashboard", tmp_path).select("username", "lesson_progress"),
        [("ann", 40)],
    )


def test_merge_delivery_is_idempotent(spark, run, csv_root, tmp_path):
    merge_args = ["merge-delivery", "monday", csv_root / "orders" / "raw_orders.csv"]
    assert run(*merge_args) == run(*merge_args, "--output", tmp_path / "summary") == 0
    assert_rows_equal(spark.read.parquet(str(tmp_path / "summary")), EXPECTED_SUMMARY)


def test_rebuild_learner_runs_saved_sql_from_sample_data(spark, sample_dir, tmp_path):
    common_args = ["--warehouse", str(tmp_path / "warehouse")]
    assert (
        main(
            [
                "compile-edits",
                sample_dir,
                *common_args,
                "--output",
                str(tmp_path / "compiled"),
            ]
        )
        == 0
    )
    models_df = spark.read.parquet(str(tmp_path / "compiled")).filter(
        "lesson_id = 'first_steps'"
    )
    self_contained_filter = (
        "status = 'ready' AND NOT contains(compiled_sql, 'natural join')"
    )
    learner = (
        models_df.filter(self_contained_filter)
        .groupBy("username")
        .count()
        .filter("count = 3")
        .sort("username")
        .first()
    )

    (tmp_path / "parcel_drops.csv").write_text(
        "parcel_no,label,noted_on,units\n1, a ,2025-01-01,3\n"
    )
    assert (
        main(
            [
                "rebuild-learner",
                learner.username,
                "first_steps",
                str(tmp_path),
                *common_args,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "rebuild-learner",
                learner.username,
                "first_steps",
                sample_dir,
                *common_args,
            ]
        )
        == 0
    )
    assert (
        main(["rebuild-learner", "nobody", "first_steps", str(tmp_path), *common_args])
        == 1
    )


def test_runs_query_by_name(spark, awkward_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "customer_name_conflicts",
                awkward_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")),
        expected_rows(awkward_dir, sales.customer_name_conflicts),
    )
