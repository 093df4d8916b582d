"""Model types: named queries over other relations, defined in SQL or as DataFrame transformations."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import DataFrame

from lessonlake.sources.warehouse import TABLE, VIEW, Schema

# Matches an input reference in a model's SQL: ref('name') or ref("name"). Group 2 captures the name.
INPUT_PATTERN = r"""ref\((['"])([A-Za-z0-9_]+)\1\)"""
INPUT_PLACEHOLDER = r"""\{\{\s*ref\s*\(\s*(['"])([A-Za-z0-9_]+)\1\s*\)\s*\}\}"""
SETTINGS_PLACEHOLDER = r"\{\{\s*config\([^{}]*\)\s*\}\}"
VIEW_CONFIG_PATTERN = r"""\{\{\s*config\([^{}]*materialized\s*=\s*['"]view['"]"""

# Replacing each match with group 1 strips trailing semicolons but preserves those in quotes or comments.
_COMMENT = r"--[^\n]*+|/\*(?:[^*]|\*(?!/))*+\*/"
_QUOTED = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|`[^`]*+`"""
TRAILING_SEMICOLON_PATTERN = rf"({_QUOTED}|{_COMMENT})|;(?=(?:[\s;]|{_COMMENT})*+\Z)"


@dataclass(frozen=True)
class FrameModel:
    """A table computed by `transform` from the DataFrames of its `inputs`.

    `date_column` is a string column of the first input that the model parses as a date.
    """

    name: str
    inputs: tuple[str, ...]
    transform: Callable[..., DataFrame]
    date_column: str | None = None
    kind: ClassVar[str] = TABLE

    def store(self, schema: Schema, marks: Mapping[str, Any] | None = None) -> None:
        """Read the inputs from `schema`, apply the transform and overwrite the model's table."""
        schema.replace_table(
            self.name, self.transform(*map(schema.read, self.inputs)), marks
        )


@dataclass(frozen=True)
class SqlModel:
    """A Spark SQL query that references each input as `{{ ref('name') }}`.

    It is materialized as a table unless it contains `{{ config(materialized='view') }}`.
    """

    name: str
    text: str
    date_column: str | None = None

    @property
    def inputs(self) -> tuple[str, ...]:
        """The relations referenced in the SQL, in order of first occurrence."""
        return tuple(
            dict.fromkeys(
                match[2] for match in re.finditer(INPUT_PLACEHOLDER, self.text)
            )
        )

    @property
    def kind(self) -> str:
        """The materialization type: table or view."""
        return VIEW if re.search(VIEW_CONFIG_PATTERN, self.text) else TABLE

    def sql_for(self, schema: Schema) -> str:
        """Compile the model to plain SQL, resolving each ref to its qualified name in `schema`."""
        query = re.sub(
            TRAILING_SEMICOLON_PATTERN,
            r"\1",
            re.sub(SETTINGS_PLACEHOLDER, "", self.text),
        )
        return re.sub(
            INPUT_PLACEHOLDER, lambda match: schema.qualify(match[2]), query
        ).strip()

    def store(self, schema: Schema, marks: Mapping[str, Any] | None = None) -> None:
        """Create or replace the model's table or view in `schema` from the compiled SQL."""
        schema.replace_from_sql(self.name, self.sql_for(schema), self.kind, marks)


Model = FrameModel | SqlModel
