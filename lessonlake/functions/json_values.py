"""Strict, typed access to JSON stored in string columns.

Objects are parsed into Spark's variant type, because writes to the store must distinguish a missing
member from a null one, and 5 from "5".

Spark's parsers stop after the first value and ignore trailing content. To detect it, the input is wrapped in
an array with its own hash as a sentinel, and is valid only if that hash is parsed as the second element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    create_map,
    expr,
    format_string,
    get,
    is_variant_null,
    json_object_keys,
    lit,
    regexp_extract_all,
    schema_of_variant,
    struct,
    substr,
    to_json,
    try_variant_get,
    when,
)

ANY = "variant"
OBJECT = "map<string,variant>"
LIST = "array<string>"

_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[\[\]{},]|[^"\[\]{},\s]++'
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def with_json(
    df: DataFrame, output_col: str, input_col: str, data_type: str = OBJECT
) -> DataFrame:
    """Parse `input_col` as `data_type` into `output_col`, which is null unless the input is strict JSON of that type.

    The result passes through a single-element `explode`, which prevents the optimizer from inlining the
    parse into every downstream filter. Duplicate keys are valid JSON, so the session is configured to keep the last.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    digest = f"string(xxhash64(`{input_col}`))"
    wrapped = f"try_parse_json(concat('[', `{input_col}`, ',', {digest}, ']'))"
    is_fully_parsed = f"try_variant_get(`{output_col}`, '$[1]', 'string') = {digest}"
    value = f"if({is_fully_parsed}, try_variant_get(`{output_col}`, '$[0]', '{data_type}'), NULL)"
    return df.withColumn(output_col, expr(wrapped)).withColumn(
        output_col, expr(f"explode(array({value}))")
    )


def json_list(input_col: str) -> Column:
    """Parse `input_col` as an array of strings, returning null unless it is a strict JSON array."""
    digest = f"string(xxhash64(`{input_col}`))"
    wrapped = f"from_json(concat('[', `{input_col}`, ',[', {digest}, ']]'), 'array<{LIST}>', {_STRICT_JSON_OPTIONS})"
    return expr(
        f"transform(array({wrapped}), pair -> if(get(pair, 1) = array({digest}), pair[0], NULL))[0]"
    )


def array_or_empty(items: Column) -> Column:
    """Coalesce a null string array to an empty array."""
    return coalesce(items, array().cast(LIST))


def is_given(member: Column) -> Column:
    """Check whether an object member is present and not JSON null. A missing member is SQL null."""
    return member.isNotNull() & ~is_variant_null(member)


def as_text(member: Column) -> Column:
    """Return a member as an unescaped string, or null if it is missing or JSON null."""
    return try_variant_get(member, "$", "string")


def as_int(member: Column) -> Column:
    """Return a member if it is a 32-bit integer, or null for anything else, including "5", 5.0 and true."""
    return when(
        schema_of_variant(member) == "BIGINT", try_variant_get(member, "$", "int")
    )


def as_list(member: Column) -> Column:
    """Return a member as an array of strings, or an empty array if it is not a JSON array."""
    return array_or_empty(try_variant_get(member, "$", LIST))


def as_object(member: Column) -> Column:
    """Return a member as a map, or null if it is not a JSON object."""
    return try_variant_get(member, "$", OBJECT)


def is_true(member: Column) -> Column:
    """Check whether a member is JSON true, as opposed to "true" or 1."""
    return to_json(member).eqNullSafe("true")


def with_member(text: Column, name: str, value: Column) -> Column:
    """Add or replace one member in a JSON object string. A null value is written as JSON null.

    Other members keep their original text, because parsing and reserializing them would round long numbers.
    """

    def make_state(depth: Column, member: Column, members: Column) -> Column:
        return struct(
            depth.alias("depth"), member.alias("member"), members.alias("members")
        )

    def consume_token(acc: Column, token: Column) -> Column:
        depth = (
            acc.depth
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        is_other_key = (
            get(json_object_keys(format_string("{%s}", acc.member)), 0) != name
        )
        updated_members = concat(
            acc.members, when(is_other_key, concat(acc.member, lit(","))).otherwise("")
        )
        is_member_end = (acc.depth == 0) | ((acc.depth == 1) & token.isin(",", "}"))
        return when(
            is_member_end, make_state(depth, lit(""), updated_members)
        ).otherwise(make_state(depth, concat(acc.member, token), acc.members))

    state = aggregate(
        regexp_extract_all(text, lit(_TOKEN), 0),
        make_state(lit(0), lit(""), lit("{")),
        consume_token,
    )
    return concat(state.members, substr(to_json(create_map(lit(name), value)), lit(2)))
