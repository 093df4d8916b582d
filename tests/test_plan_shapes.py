"""Test physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from lessonlake.cli import named_queries

QUERIES = named_queries()


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name):
        QUERIES[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "learner_dashboard",
        "lessons_by_progress",
        "model_build_levels",
        "run_selection_with_children",
        "step_labels",
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partitions(plan_of, name):
    assert not re.search(
        r"Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan_of(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "dim_customers",
        "restore_sessions",
        "lookup_by_key",
        "model_ref_edges",
        "quiz_summary",
    ],
)
def test_no_broadcast_above_threshold(plan_of, as_if_large, name):
    assert "Broadcast" not in plan_of(name)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("dim_customers")
    assert "EqualTo(status,completed)" in plan
    assert not re.search(r"ReadSchema:.*(order_id|order_date|join_date)", plan)
    assert "StringStartsWith(store_key,progress:)" in plan_of("progress_with_defaults")


@pytest.mark.parametrize("name", ["progress_history", "top_customers_per_store"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


def test_top_customers_and_store_totals_share_one_scan(spark, sample_dir, capsys):
    top_customers_df = QUERIES["top_customers_per_store"](spark, sample_dir)
    top_customers_df.collect()
    top_customers_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[[^\]]*amount", final_plan)) == 1


@pytest.mark.parametrize("name", ["session_payload_patch", "refused_storage_calls"])
def test_json_is_read_and_parsed_once_per_row(plan_of, name):
    plan = plan_of(name)
    assert (
        len(re.findall(r"parseJson|from_json", plan))
        == len(re.findall("ReadSchema", plan))
        == 1
    )


def test_merge_does_not_sort_or_shuffle_unchanged_rows(plan_of):
    unchanged_rows_plan = (
        plan_of("merge_model_edits").partition("Union")[2].partition("Scan parquet")[0]
    )
    assert "LeftAnti" in unchanged_rows_plan and not re.search(
        "Sort|Exchange", unchanged_rows_plan
    )
