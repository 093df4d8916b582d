"""Helpers for hashing, string formatting and rule-based labelling."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    element_at,
    get,
    initcap,
    lit,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    substring,
    transform,
    when,
)

# A tenant's schema name is this prefix followed by the leading hex digits of the tenant name's SHA-256.
TENANT_PREFIX = "learner_"
TENANT_DIGITS = 8

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def is_filled(column: str) -> Column:
    """Check whether a string column is neither null nor empty. Whitespace counts as content."""
    text = col(column)
    return text.isNotNull() & (text != "")


def sha256(text: Column) -> Column:
    """Return the SHA-256 of the UTF-8 text as 64 lowercase hex digits."""
    return sha2(text, 256)


def tenant_schema(name: Column) -> Column:
    """Derive the schema name from a tenant name column. Different tenant names can collide."""
    return concat(lit(TENANT_PREFIX), substring(sha256(name), 1, TENANT_DIGITS))


def tenant_schema_name(name: str) -> str:
    """Return the schema name for a single tenant. This is the plain Python equivalent of `tenant_schema`."""
    return (
        TENANT_PREFIX + hashlib.sha256(name.encode("utf-8")).hexdigest()[:TENANT_DIGITS]
    )


def title_case(text: Column) -> Column:
    """Capitalise every run of letters. Unlike `initcap`, a digit or a dot also starts a new word."""
    runs = regexp_extract_all(text, lit(f"[{_CASED}]+|[^{_CASED}]+"), 0)
    return array_join(transform(runs, lambda run: initcap(run)), "")


def word(text: Column, position: int) -> Column:
    """Return the whitespace-delimited word at the 1-based `position`, or null if there is none."""
    return get(regexp_extract_all(text, lit(r"(?U)\S+"), 0), position - 1)


def after_first_space(text: Column) -> Column:
    """Return the substring after the first space, or the whole string if it has none."""
    return element_at(split(text, " ", 2), -1)


def remove_whitespace(text: Column) -> Column:
    """Remove all spaces, tabs and line breaks."""
    return regexp_replace(text, r"[ \t\r\n]+", "")


def first_matching_label(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first rule whose condition is true, or `otherwise` if none matches."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)
