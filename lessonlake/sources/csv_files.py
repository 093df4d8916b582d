"""Lossless CSV reading and writing in a single strict dialect.

Files are UTF-8 and comma-delimited, and start with a header. Records end in LF or CRLF. A field containing
a comma, quote, CR or LF is quoted, with its quotes doubled; anywhere else a quote or CR is malformed. An empty
field is null. An empty line is a null row in a single-column file, and is skipped otherwise.

Spark's CSV reader can't split such a file, and its modes handle line breaks and unescaped quotes inconsistently.
Files are therefore read as text and split on unquoted line feeds, and all records use the same parsing expressions.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    left,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    split,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from lessonlake.errors import SeedError
from lessonlake.functions.text import first_matching_label
from lessonlake.functions.times import iso_date
from lessonlake.session import estimate_size_bytes
from lessonlake.sources.scratch import stage

WHOLE_FILE_BYTES_OPTION = "spark.lessonlake.wholeCsvBytes"
DEFAULT_WHOLE_FILE_BYTES = 32 * 1024**2
MIN_PART_FILE_ROWS = 32_000
MAX_PART_FILE_ROWS = 250_000

_WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_BOM = "\N{BYTE ORDER MARK}"
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_NEXT_FIELD_PATTERN = r'\G,"?+((?<=")(?:[^"]++|"")*+|[^,]*+)"?'
_NEXT_RECORD_PATTERN = r'\G(?!\z)((?:[^"\n]++|"[^"]*+"?)*+)\n?'
_BYTES_PER_STORED_ROW = 10

_TYPE_BITS = {"bigint": 1, "double": 2, "date": 4}
_NUMERIC_START_CHARS = "0123456789+-.iInN"
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DOUBLE_PATTERN = (
    r"(?i)^([+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)|nan)\z"
)


def write_csv(rows: DataFrame, path: str, single_file: bool = False) -> None:
    """Write `rows` to a new directory of CSV part files with headers, sized so all cores can read in parallel.

    Set `single_file` for consumers that need one file. The write then runs in a single task.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    rows_per_core = estimate_size_bytes(rows) // _BYTES_PER_STORED_ROW // cores
    rows_per_file = min(max(rows_per_core, MIN_PART_FILE_ROWS), MAX_PART_FILE_ROWS)
    # The writer drops empty lines, so empty values must be quoted in single-column output.
    empty_value = '""' if len(rows.columns) == 1 else ""
    writer = (
        rows.coalesce(1).write
        if single_file
        else rows.write.option("maxRecordsPerFile", rows_per_file)
    )
    writer.options(
        **_WRITE_OPTIONS, header=True, nullValue=empty_value, emptyValue=empty_value
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema_ddl: str | None = None
) -> DataFrame:
    """Read a CSV file or directory using `schema_ddl`, or as string columns named by the header if omitted.

    A header that doesn't match the schema, a malformed record or an unclosed quote fails the job that reads it.
    Files up to `WHOLE_FILE_BYTES_OPTION` are each split into records by one task. Larger files are split in
    parallel, which requires a shuffle and produces the same records.
    """
    lines = spark.read.text(path, lineSep="\n")
    file_size = col("_metadata.file_size")
    schema = (
        StructType.fromDDL(schema_ddl) if schema_ddl else _schema_from_header(lines)
    )
    size_threshold = int(
        spark.conf.get(WHOLE_FILE_BYTES_OPTION, str(DEFAULT_WHOLE_FILE_BYTES))
    )
    small_files = spark.read.text(path, wholetext=True).filter(
        file_size <= size_threshold
    )
    exploded_records = posexplode(
        regexp_extract_all("value", lit(_NEXT_RECORD_PATTERN), 1)
    )
    records = small_files.select(exploded_records).selectExpr(
        "col AS value", "pos = 0 AS is_header"
    )
    if estimate_size_bytes(lines) > size_threshold:
        records = records.union(
            _merge_multiline_records(lines.filter(file_size > size_threshold))
        )
    return _parse_records(records, schema)


def _schema_from_header(lines: DataFrame) -> StructType:
    header = lines.filter(col("_metadata.file_block_start") == 0).first()
    if header is None:
        raise SeedError("there is no header")
    names = next(csv.reader([header.value.removeprefix(_BOM).partition("\r")[0]]))
    if not names or not all(names):
        raise SeedError("the header leaves a column without a name")
    return StructType([StructField(name, StringType()) for name in names])


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into complete records and flag each file's header.

    A line continues a record if an odd number of quotes precede it in the file. The running count is
    computed per file block and offset by the preceding blocks, so no task processes a whole file.
    Unclosed quotes are detected from block totals and unescaped quotes per line, before any lines are merged.
    """
    block_keys = ["file", "block"]
    lines = stage(
        lines.select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("line"),
            "value",
            F.expr(
                """(octet_length(value) - octet_length(replace(value, '"'))) & 1 AS toggles_quote"""
            ),
        )
    )
    block_totals = lines.groupBy(*block_keys).agg(F.sum("toggles_quote").alias("total"))
    if (
        not block_totals.groupBy("file")
        .agg(F.sum("total").alias("total"))
        .filter("(total & 1) = 1")
        .isEmpty()
    ):
        raise SeedError("a quote is never closed")

    running_total = F.sum("total").over(Window.partitionBy("file").orderBy("block"))
    block_window = Window.partitionBy(*block_keys).orderBy("line")
    lines = lines.join(
        block_totals.withColumn("offset", running_total - col("total")), block_keys
    ).withColumns(
        {
            "toggles": col("offset") + F.sum("toggles_quote").over(block_window),
            "is_header": (col("block") == 0) & (row_number().over(block_window) == 1),
        }
    )
    is_single_line = F.expr("toggles_quote = 0 AND (toggles & 1) = 0")
    balanced_line = F.expr(
        """concat(repeat('"', int(toggles - toggles_quote & 1)), value, repeat('"', int(toggles & 1)))"""
    )
    is_valid = balanced_line.rlike(rf"\A{_BOM}?{_RECORD_PATTERN}\r?\z")
    validated_line = when(is_valid, col("value")).otherwise(
        _raise_parse_error("Malformed CSV line")
    )
    record = array_join(
        sort_array(
            collect_list(struct("block", "line", validated_line.alias("value")))
        )["value"],
        "\n",
    )
    multiline = lines.filter(~is_single_line).groupBy(
        "file", F.expr("(toggles - 1) div 2")
    )
    multiline = multiline.agg(
        record.alias("value"), bool_or("is_header").alias("is_header")
    )
    return (
        lines.filter(is_single_line)
        .select("value", "is_header")
        .union(multiline.select("value", "is_header"))
    )


def _raise_parse_error(reason: str) -> Column:
    return raise_error(concat(lit(f"{reason}: "), left("value", lit(200))))


def _parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse records into typed rows. Only those with a quote or CR need regex parsing; the rest are split on commas."""
    record, num_columns = col("value"), len(schema)
    stripped_sql = (
        f"if(is_header AND startswith(value, '{_BOM}'), substring(value, 2), value)"
    )
    stripped_sql = rf"if(endswith(value, '\r'), left({stripped_sql}, length({stripped_sql}) - 1), {stripped_sql})"
    regex_fields = regexp_extract_all(
        concat(lit(","), record), lit(_NEXT_FIELD_PATTERN), 1
    )
    fields = (
        when(~record.contains('"') & ~record.contains("\r"), split(record, ","))
        .when(record.rlike(rf"\A{_RECORD_PATTERN}\z"), regex_fields)
        .otherwise(_raise_parse_error("Malformed CSV record"))
    )
    field_exprs = [
        f"""nullif(replace(fields[{index}], '""', '"'), '')"""
        for index in range(num_columns)
    ]
    header_names = F.expr(
        f"array({', '.join(f'lower({expr})' for expr in field_exprs)})"
    )
    is_data_row = (
        when(F.expr(f"value = '' AND NOT is_header AND {num_columns} > 1"), False)
        .when(
            size("fields") != num_columns,
            _raise_parse_error(f"A CSV record should have {num_columns} fields"),
        )
        .when(~col("is_header"), True)
        .when(header_names == lit([name.lower() for name in schema.names]), False)
        .otherwise(_raise_parse_error(f"The CSV header should be {schema.names}"))
    )

    def cast_field(index: int, column: StructField) -> Column:
        if column.dataType == StringType():
            return F.expr(field_exprs[index]).alias(column.name)
        value = F.expr(f"try_cast(fields[{index}] AS {column.dataType.simpleString()})")
        validated_value = coalesce(
            value, _raise_parse_error(f"Wrong type of {column.name}")
        )
        return when(F.expr(f"fields[{index}] != ''"), validated_value).alias(
            column.name
        )

    # The single-element `explode` stops the optimizer from re-evaluating the split for each field reference.
    split_records = records.withColumn("value", F.expr(stripped_sql)).withColumn(
        "fields", explode(array(fields))
    )
    return split_records.filter(is_data_row).select(
        *map(cast_field, range(num_columns), schema)
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Return one row per string column with `column_no`, `column_name`, `inferred_type` and `filled_fields`.

    The type is the first of bigint, double and date that matches every non-empty value, otherwise string. All
    rows are scanned in one pass, because a type inferred from a sample would fail the load at the first mismatch.
    """
    names = df.columns
    df = df.toDF(*[f"field_{index}" for index in range(len(names))])

    def profile_column(index: int) -> Column:
        column = f"field_{index}"
        common_mask = bit_and(_compatible_type_mask(column))
        type_conditions = {
            dtype: common_mask.bitwiseAND(bit) > 0 for dtype, bit in _TYPE_BITS.items()
        }
        return struct(
            lit(index + 1).alias("column_no"),
            lit(names[index]).alias("column_name"),
            first_matching_label(type_conditions, "string").alias("inferred_type"),
            F.expr(f"count_if({column} != '') AS filled_fields"),
        )

    profiles = df.agg(array(*map(profile_column, range(len(names)))).alias("columns"))
    return profiles.select(inline("columns"))


def _compatible_type_mask(column: str) -> Column:
    """Return a `_TYPE_BITS` bitmask of the types a value is compatible with, or null if it is empty.

    Regex matching is expensive, so cheap checks run first and most values need at most one regex.
    """
    value = col(column)
    is_integer = ~value.contains(".") & value.rlike(_INTEGER_PATTERN)
    mask = (
        when(F.expr(f"NOT contains('{_NUMERIC_START_CHARS}', left({column}, 1))"), 0)
        .when(value.contains("-") & iso_date(column).isNotNull(), _TYPE_BITS["date"])
        .when(
            is_integer & value.try_cast("bigint").isNotNull(),
            _TYPE_BITS["bigint"] | _TYPE_BITS["double"],
        )
        .when(value.rlike(_DOUBLE_PATTERN), _TYPE_BITS["double"])
        .otherwise(0)
    )
    return when(value != "", mask)
