"""Tests for CSV exports, seed loading and sorted files. The malformed files are synthetic."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from lessonlake.errors import SeedError
from lessonlake.session import create_literal_df, session_options
from lessonlake.sources import queries
from lessonlake.sources.csv_files import infer_types, read_csv, write_csv
from lessonlake.sources.seeds import load_folders, load_seed
from lessonlake.sources.sorted_files import (
    read_with_row_numbers,
    source_position,
    write_sorted,
)
from lessonlake.sources.tables import read_table
from tests.awkward import NAMES
from tests.compare import assert_rows_equal, collect_sorted_rows

COLUMNS = "id int, name string"
TEXTS = [
    *NAMES,
    "\n",
    "\r",
    "\n\n,\n",
    '"',
    '""',
    '"\n"',
    "#not a comment",
    "\\N",
    "\t",
    "a\x00b",
    "x" * 20_000,
]


def test_csv_export_round_trips_values(spark, any_size, tmp_path):
    df = create_literal_df(
        spark,
        [(text, index, text) for index, text in enumerate(TEXTS)],
        "a string, n int, b string",
    )
    write_csv(df, str(tmp_path / "export"))
    loaded_df = read_csv(spark, str(tmp_path / "export"), "a string, n int, b string")
    assert_rows_equal(
        loaded_df,
        [(text or None, index, text or None) for index, text in enumerate(TEXTS)],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
@pytest.mark.parametrize(
    "name", ["plain", 'first\n"second",\nthird'], ids=["one_line", "several_lines"]
)
def test_large_file_is_split_across_partitions(
    spark, as_if_large, tmp_path, line_end, name
):
    escaped = name.replace('"', '""')
    path = tmp_path / "large.csv"
    path.write_bytes(
        line_end.join(
            ["id,name", *[f'{row_id},"{escaped}"' for row_id in range(300)], ""]
        ).encode()
    )
    with session_options(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "257",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        loaded_df = read_csv(spark, str(path), COLUMNS)
        assert_rows_equal(loaded_df, [(row_id, name) for row_id in range(300)])
        assert loaded_df.selectExpr("spark_partition_id()").distinct().count() > 1


# Synthetic malformed CSV files.
MALFORMED_CSV_CASES = {
    "too_few": "id,name\n2\n",
    "too_many": "id,name\n2,b,extra\n",
    "wrong_type": "id,name\ntwo,b\n",
    "wrong_header": "name,id\n2,3\n",
    "wrong_header_several_lines": 'id,other\n2,"b\nc"\n',
    "unclosed_quote": 'id,name\n"2,b\n3,c\n',
    "unclosed_quote_in_last_field": 'id,name\n2,"b\n3,c\n',
    "stray_quote": 'id,name\n1,5" pipe\n',
    "two_stray_quotes": 'id,name\n1,5" pipe\n2,b\n3,7" pipe\n',
    "text_after_a_quote": 'id,name\n1,"a"b\n',
    "bare_carriage_return": "id,name\n1,a\r2,b\n",
    "line_of_spaces": "id,name\n1,a\n  \n",
    "blank_line_before_the_header": '\nid,name\n1,"a\nb"\n',
}


@pytest.mark.parametrize(
    "content", MALFORMED_CSV_CASES.values(), ids=MALFORMED_CSV_CASES
)
def test_rejects_malformed_file_and_preserves_existing_table(
    schema, any_size, tmp_path, content
):
    path = tmp_path / "people.csv"
    schema.replace_table("people", create_literal_df(schema.spark, [(1, "a")], COLUMNS))
    path.write_text(content)
    with pytest.raises(SeedError, match="people.csv"):
        load_seed(schema, str(path), COLUMNS)
    assert_rows_equal(schema.read("people"), [(1, "a")])


VALID_CSV_CASES = {
    "quoted_carriage_return": ('id,name\n1,"a\r2,b"\n', [(1, "a\r2,b")]),
    "quoted_crlf_in_an_lf_file": ('id,name\n1,"a\r\nb"\n', [(1, "a\r\nb")]),
    "quoted_breaks_in_a_crlf_file": (
        'id,name\r\n1,"a\r\nb\nc\r"\r\n',
        [(1, "a\r\nb\nc\r")],
    ),
    "a_header_inside_quotes": ('id,name\n1,"\nid,name\n\n"', [(1, "\nid,name\n\n")]),
    "blank_lines": ("id,name\n\n1,a\r\n\r\n,\n", [(1, "a"), (None, None)]),
    "quoted_header_after_a_mark": (
        '\N{BYTE ORDER MARK}"ID",name\n"1",""\n',
        [(1, None)],
    ),
}


@pytest.mark.parametrize(
    ("content", "rows"), VALID_CSV_CASES.values(), ids=VALID_CSV_CASES
)
def test_read_csv_returns_same_rows_regardless_of_file_size(
    spark, any_size, tmp_path, content, rows
):
    (tmp_path / "people.csv").write_bytes(content.encode())
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "5"}):
        assert_rows_equal(read_csv(spark, str(tmp_path / "people.csv"), COLUMNS), rows)


def test_single_column_csv_preserves_nulls(spark, any_size, tmp_path):
    rows = [(1,), (None,), (3,), (None,)]
    write_csv(create_literal_df(spark, rows, "id int"), str(tmp_path / "written"))
    (tmp_path / "typed").write_text("id\n1\n\n3\n\n")
    for name in ("written", "typed"):
        assert_rows_equal(read_csv(spark, str(tmp_path / name), "id int"), rows)


def test_quoted_last_field_can_span_lines(schema, tmp_path):
    (tmp_path / "people.csv").write_text('id,name\n2,"b\n3,c"\n')
    assert_rows_equal(
        load_seed(schema, str(tmp_path / "people.csv"), COLUMNS), [(2, "b\n3,c")]
    )


def test_reload_overwrites_rows_and_infers_undeclared_types(schema, tmp_path):
    path = tmp_path / "visits.csv"
    for content in (
        "id\n7\n",
        "\N{BYTE ORDER MARK}id,day,unit price,note\n1,2024-01-02,3,\n2,,4.5,\n",
    ):
        path.write_text(content)
        load_seed(schema, str(path))
    assert schema.read("visits").dtypes == [
        ("id", "bigint"),
        ("day", "date"),
        ("unit price", "double"),
        ("note", "string"),
    ]
    assert_rows_equal(
        schema.read("visits"), [(1, date(2024, 1, 2), 3.0, None), (2, None, 4.5, None)]
    )


def test_single_value_can_change_inferred_type(spark):
    expected_types = {
        ("1", "-9223372036854775808"): "bigint",
        ("1", "+007"): "bigint",
        ("1", "9223372036854775808"): "double",
        ("1", "-1.5E-3"): "double",
        ("1", "NaN"): "double",
        ("1", "-Infinity"): "double",
        ("1", " 1"): "string",
        ("1", "1d"): "string",
        ("1", "2024-01-01"): "string",
        ("2024-01-01", "2024-02-29"): "date",
        ("2024-01-01", "2025-02-29"): "string",
    }
    base_row, last_row = zip(*expected_types, strict=True)
    df = create_literal_df(
        spark,
        [base_row] * 50 + [last_row],
        ", ".join(f"c{index} string" for index in range(len(last_row))),
    )
    assert [row.inferred_type for row in infer_types(df).collect()] == list(
        expected_types.values()
    )


def test_loads_all_values_inferred_as_double(schema, tmp_path):
    (tmp_path / "reals.csv").write_text("real\n+1\n.5\n2.\n1e3\nInfinity\n-inf\nnan\n")
    actual = [
        str(value)
        for (value,) in load_seed(schema, str(tmp_path / "reals.csv")).collect()
    ]
    assert actual == ["1.0", "0.5", "2.0", "1000.0", "inf", "-inf", "nan"]


def test_load_folders_loads_only_csv_files(schema, tmp_path):
    (tmp_path / "shop").mkdir()
    for name, content in {
        "items.csv": "a,b\n1,\n",
        "bare.csv": "a\n",
        "notes.txt": "a\n1\n",
    }.items():
        (tmp_path / "shop" / name).write_text(content)
    assert_rows_equal(
        load_folders(schema, str(tmp_path), ["shop", "absent"]),
        [("shop", "bare", 0, 1, 0), ("shop", "items", 1, 2, 1)],
    )
    assert_rows_equal(load_folders(schema, str(tmp_path), ["absent"]), [])
    with pytest.raises(SeedError, match="same table"):
        load_folders(schema, str(tmp_path), ["shop", "shop"])


def test_write_sorted_orders_rows_across_files_and_splits_skewed_keys(spark, tmp_path):
    spark.range(3000).selectExpr(
        "if(id < 2000, 'copy', nullif(string(id), '2500')) AS name"
    ).write.parquet(str(tmp_path / "in"))
    df = spark.read.parquet(str(tmp_path / "in"))
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    ):
        write_sorted(df, ["name"], str(tmp_path / "out"), source_position())
    partitions = [
        pq.read_table(path)["name"].to_pylist()
        for path in sorted((tmp_path / "out").glob("part-*"))
    ]
    expected = [*sorted(name for (name,) in df.dropna().collect()), None]
    assert [name for partition in partitions for name in partition] == expected
    assert max(map(len, partitions)) < 1000
    assert_rows_equal(
        read_with_row_numbers(spark, str(tmp_path / "out"), df.schema),
        list(enumerate(expected, start=1)),
    )


def test_table_preview_returns_five_source_rows(spark, sample_dir, empty_dir):
    preview = collect_sorted_rows(queries.table_preview(spark, sample_dir))
    assert len(preview) == 5 and set(preview) <= set(
        collect_sorted_rows(read_table(spark, sample_dir, "cafe_orders"))
    )
    assert queries.table_preview(spark, empty_dir).isEmpty()
