"""Tests for tables, views and keyed tables: recovery after failures and restarts, and write amplification."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from lessonlake.errors import JobError, WriteConflict
from lessonlake.session import create_literal_df, session_options
from lessonlake.sources import files
from lessonlake.sources.keyed_table import (
    BUCKET_BYTES_OPTION,
    MAX_LAYERS,
    NOW,
    KeyedTable,
    TableLayout,
)
from lessonlake.sources.scratch import get_checkpoint_dir, stage
from lessonlake.sources.warehouse import TABLE, VIEW, Warehouse
from tests.compare import assert_rows_equal
from tests.faults import INJECTED_FAILURE_MESSAGE, inject_task_failure, stopped_at

SCORES = TableLayout(
    "scores",
    keys=("id",),
    columns={"id": "bigint", "score": "int", "seen": "timestamp_ntz"},
    required=("score",),
    defaults={"score": "0", "seen": NOW},
)
NOON = datetime(2025, 1, 1, 12)


def test_view_reflects_source_table_and_either_can_replace_the_other(spark, schema):
    schema.replace_table("source", spark.range(1))
    schema.replace_view(
        "derived", f"SELECT id + 10 AS id FROM {schema.qualify('source')} -- a comment"
    )
    schema.replace_table("source", schema.read("source").union(spark.range(1, 2)))
    assert_rows_equal(schema.read("derived"), [(10,), (11,)])

    schema.replace_table("derived", schema.read("derived").toDF("renamed"))
    schema.replace_view("source", "SELECT 'text' AS other")
    assert schema.relations() == {"derived": TABLE, "source": VIEW}
    assert schema.read("derived").columns == ["renamed"]


def test_failed_write_preserves_previous_table_version(spark, schema, restart):
    schema.replace_table("numbers", spark.range(2))
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        schema.replace_table("numbers", inject_task_failure(spark.range(5)))
    with stopped_at("numbers"):
        schema.replace_table("numbers", spark.range(5))
    with pytest.raises(AnalysisException):
        schema.replace_view("numbers", "SELECT * FROM nowhere")
    for reader in (schema, restart().schema("main")):
        assert_rows_equal(reader.read("numbers"), [(0,), (1,)])


def test_restart_restores_tables_and_nested_views(spark, schema, restart):
    schema.replace_table("c", spark.range(1), {"note": 1})
    schema.replace_view("b", f"SELECT * FROM {schema.qualify('c')}")
    schema.replace_view("a", f"SELECT * FROM {schema.qualify('b')}")
    spark.sql(f"DROP DATABASE {schema.database} CASCADE")

    reopened = restart().schema("main")
    assert reopened.relations() == {"a": VIEW, "b": VIEW, "c": TABLE}
    assert reopened.definition("c").marks == {"note": 1}
    reopened.replace_table("c", spark.range(2))
    assert_rows_equal(reopened.read("a"), [(0,), (1,)])


def test_cleanup_removes_only_superseded_versions_from_current_run(
    spark, schema, restart, tmp_path
):
    schema.replace_table("numbers", spark.range(1))
    previous_run_dir = Path(
        schema.definition("numbers").folders[0].removeprefix("file:")
    )
    reopened = restart().schema("main")
    for row_count in range(2, 7):
        reopened.replace_table("numbers", spark.range(row_count))
    assert previous_run_dir.exists()
    assert len(list(previous_run_dir.parent.glob("rows-*"))) == 3


def test_stale_writer_is_rejected(spark, schema, restart):
    schema.replace_table("numbers", spark.range(1))
    restart().schema("main").replace_table("numbers", spark.range(2))
    with pytest.raises(JobError, match="another writer"):
        schema.replace_table("numbers", spark.range(3))
    assert restart().schema("main").read("numbers").count() == 2


def test_managed_table_is_not_overwritten(spark, schema):
    spark.range(2).write.saveAsTable(schema.qualify("theirs"))
    with pytest.raises(JobError, match="managed table"):
        schema.replace_table("theirs", spark.range(3))
    assert schema.read("theirs").count() == 2


def test_warehouse_path_supports_quotes_and_spaces(spark, tmp_path):
    schema = (
        Warehouse(spark, str(tmp_path / "it's a folder"), "awkward_path_")
        .schema("main")
        .create()
    )
    for row_count in (1, 2):
        assert (
            schema.replace_table("numbers", spark.range(row_count)).count() == row_count
        )


def test_identifier_validation_rejects_path_traversal_and_sql_injection(
    warehouse, schema
):
    with pytest.raises(ValueError, match="not a name"):
        warehouse.schema("../other")
    with pytest.raises(ValueError, match="not a name"):
        schema.read("a`; DROP TABLE b")


def test_relations_exclude_temporary_views(spark, schema):
    spark.range(1).createOrReplaceTempView("only_temporary")
    assert schema.relations() == {}


def test_stage_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in stage(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_missing_columns_get_defaults_and_explicit_nulls_are_preserved(spark, schema):
    table = KeyedTable(schema, SCORES).create()
    assert schema.read("scores").isEmpty()
    table.append(create_literal_df(spark, [(1, None, None)], SCORES.ddl()))
    KeyedTable(schema, SCORES).create(spark.range(100)).append_unseen(
        spark.range(1, 3), NOON
    )
    assert_rows_equal(table.read(), [(1, None, None), (2, 0, NOON)])
    assert_rows_equal(schema.read("scores").select("id"), [(1,), (2,)])


def test_repeated_appends_trigger_compaction(spark, schema):
    table = KeyedTable(schema, SCORES)
    batch_count = MAX_LAYERS + 2
    for row_id in range(batch_count):
        table.append(spark.range(row_id, row_id + 1))
    assert len(schema.definition("scores").folders) == 2
    assert_rows_equal(
        table.read().select("id"), [(row_id,) for row_id in range(batch_count)]
    )


def test_insert_rejects_entire_batch_on_constraint_violation(spark, schema):
    table = KeyedTable(schema, SCORES).create()
    schema_ddl = "seq bigint, id bigint, score int"
    assert_rows_equal(
        table.insert(create_literal_df(spark, [(1, 1, 5)], schema_ddl), NOON), []
    )
    violations_df = table.insert(
        create_literal_df(spark, [(2, 2, 5), (3, 1, None)], schema_ddl), NOON
    )
    assert_rows_equal(violations_df, [(3, "not_null"), (3, "primary_key")])
    assert_rows_equal(table.read(), [(1, 5, NOON)])


def test_large_table_upsert_avoids_full_rewrite_and_lookup_prunes_files(
    spark, schema, restart
):
    with session_options(spark, {BUCKET_BYTES_OPTION: "100000"}):
        table = KeyedTable(schema, SCORES).create(
            stage(spark.range(200_000).selectExpr("id", "1 AS score"))
        )
        initial_size = files.size(spark, schema.folder)
        assert 4 * len(table.get(spark.range(7, 8)).inputFiles()) < len(
            table.read().inputFiles()
        )

        table.upsert(create_literal_df(spark, [(0, 2), (7, None)], "id int, score int"))
        assert files.size(spark, schema.folder) < 1.02 * initial_size
        table.delete(spark.range(1000, 500_000))
        table.append(spark.range(-1, 0))

    reopened = restart().schema("main")
    expected = {**dict.fromkeys(range(1000), 1), 0: 2, 7: None, -1: 0}
    assert_rows_equal(
        KeyedTable(reopened, SCORES).read().drop("seen"), list(expected.items())
    )
    assert_rows_equal(reopened.read("scores").drop("seen"), list(expected.items()))
    assert_rows_equal(table.get(spark.range(7, 9)).drop("seen"), [(7, None), (8, 1)])
    assert reopened.relations() == {"scores": TABLE}


def test_compaction_preserves_updates_and_deletes_and_skips_large_base_layer(
    spark, schema
):
    table = KeyedTable(schema, SCORES).create(spark.range(50_000))
    (base_layer_dir,) = schema.definition("scores").folders
    table.delete(spark.range(2))
    for score in range(MAX_LAYERS):
        table.upsert(
            create_literal_df(spark, [(1, score), (2, -score)], "id int, score int")
        )
    assert (
        schema.definition("scores").folders[0] == base_layer_dir
        and len(schema.definition("scores").folders) == 3
    )
    assert_rows_equal(
        table.read().filter("id < 4").drop("seen"),
        [(1, MAX_LAYERS - 1), (2, 1 - MAX_LAYERS), (3, 0)],
    )


def test_table_exposes_user_columns_regardless_of_name(spark, schema):
    assert schema.replace_table("odd", spark.range(1).toDF("stored_part")).columns == [
        "stored_part"
    ]


def test_merge_retries_after_write_conflict(spark, schema, restart):
    writer = KeyedTable(schema, SCORES).create(spark.range(1))
    concurrent_writer = KeyedTable(restart().schema("main"), SCORES)
    concurrent_writes = [
        lambda: concurrent_writer.merge(
            spark.range(1),
            lambda stored_df, _: stored_df.selectExpr("id", "score + 1 score"),
        )
    ]

    def add_ten(stored_df, _):
        while concurrent_writes:
            concurrent_writes.pop()()
        return stored_df.selectExpr("id", "score + 10 AS score")

    writer.merge(spark.range(1), add_ten)
    assert_rows_equal(concurrent_writer.read().select("score"), [(11,)])
    concurrent_writer.add(spark.range(1, 2), {"delivery": "monday"})
    with pytest.raises(WriteConflict):
        writer.add(spark.range(1, 2), {"delivery": "monday"})


def test_reopening_restores_catalog_entry_dropped_by_interrupted_write(
    spark, warehouse, schema, monkeypatch
):
    schema.replace_table("numbers", spark.range(2))
    original_sql = spark.sql

    def fail_on_create_table(statement):
        if statement.startswith("CREATE TABLE"):
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return original_sql(statement)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(spark, "sql", fail_on_create_table)
        schema.replace_table("numbers", spark.range(5).toDF("other"))
    assert schema.relations() == {}
    assert_rows_equal(
        Warehouse(spark, warehouse.folder, warehouse.prefix)
        .schema("main")
        .read("numbers"),
        [(0,), (1,)],
    )


def test_unused_paths_from_previous_runs_are_listed_but_not_deleted(
    spark, schema, restart
):
    schema.replace_table("numbers", spark.range(1))
    (previous_run_dir,) = schema.definition("numbers").folders
    reopened = restart().schema("main")
    reopened.replace_table("numbers", spark.range(2))
    assert [path for path in reopened.unused_paths() if not path.endswith(".json")] == [
        previous_run_dir
    ]
    assert files.exists(spark, previous_run_dir)
