"""Fault injection helpers for failing a job mid-run."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, raise_error, spark_partition_id

from lessonlake.sources.warehouse import RelationDefinition, Schema

INJECTED_FAILURE_MESSAGE = "stopped on purpose"


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame that raises an error inside a Spark task when evaluated."""
    return df.filter(
        raise_error(
            concat(lit(INJECTED_FAILURE_MESSAGE), spark_partition_id().cast("string"))
        ).isNull()
    )


@contextmanager
def stopped_at(table_name: str, after: bool = False) -> Iterator[None]:
    """Inject a failure just before (or just `after`) `table_name` is published, and expect the block to raise it."""
    original_publish = Schema.publish

    def publish_with_failure(
        schema: Schema, name: str, definition: RelationDefinition
    ) -> None:
        if after or name != table_name:
            original_publish(schema, name, definition)
        if name == table_name:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Schema, "publish", publish_with_failure)
        yield
