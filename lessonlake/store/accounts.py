"""Validate sign-ups and create accounts from them."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, coalesce, col, count, length, lit

from lessonlake.functions.text import (
    first_matching_label,
    is_filled,
    sha256,
    tenant_schema,
)
from lessonlake.operators.joins import skew_lookup_join
from lessonlake.operators.keyed import DELETED, SEQ, get_earliest_records
from lessonlake.sources.keyed_table import KeyedTable
from lessonlake.sources.warehouse import Schema
from lessonlake.store.layouts import ACCOUNTS, REJECTED_SIGNUPS

MIN_SECRET_LENGTH = 6
VALID = "ok"


def validate_signups(signups: DataFrame) -> DataFrame:
    """Add a `verdict` column with the first validation rule each sign-up fails, or 'ok'."""
    email = col("email")
    rules = {
        "empty_field": ~reduce(
            and_, map(is_filled, ["username", "email", "secret", "confirmation"])
        ),
        "short_secret": length("secret") < MIN_SECRET_LENGTH,
        "mismatch": col("secret") != col("confirmation"),
        "bad_email": ~(email.contains("@") & email.contains(".")),
    }
    return signups.withColumn("verdict", first_matching_label(rules, VALID))


def _build_account_requests(signups: DataFrame) -> DataFrame:
    """Build an account request for each valid sign-up. The password is hashed before any shuffle.

    The hash is plain SHA-256 to match the platform's stored accounts; it is not a hardened password hash.
    """
    valid_signups = validate_signups(signups).filter(col("verdict") == VALID)
    return valid_signups.select(
        "username",
        SEQ,
        sha256(col("secret")).alias("password_hash"),
        "email",
        col("ts").alias("created_at"),
    )


def get_earliest_valid_signups(signups: DataFrame) -> DataFrame:
    """Return the account request from each username's earliest valid sign-up, including its `seq`."""
    return get_earliest_records(
        _build_account_requests(signups), ["username"]
    ).withColumn("schema_name", tenant_schema(col("username")))


def invalid_forms(signups: DataFrame) -> DataFrame:
    """Return the sign-ups that fail validation, with their `verdict` and without the password columns."""
    return (
        validate_signups(signups)
        .filter(col("verdict") != VALID)
        .select(*REJECTED_SIGNUPS.columns)
    )


def admit(accounts: KeyedTable, signups: DataFrame) -> None:
    """Upsert an account from each username's earliest valid sign-up, if the name is free or held by a later sign-up."""

    def build_upserts(
        existing_accounts: DataFrame, new_signups: DataFrame
    ) -> DataFrame:
        is_available = coalesce(col(DELETED), lit(True)) | (col(SEQ) < col("form_seq"))
        candidates = get_earliest_valid_signups(new_signups).join(
            existing_accounts.select("username", DELETED, *ACCOUNTS.hidden),
            "username",
            "left",
        )
        return (
            candidates.filter(is_available)
            .withColumn("form_seq", col(SEQ))
            .drop(DELETED)
        )

    accounts.merge(signups, build_upserts)


def register_signups(schema: Schema, signups: DataFrame) -> DataFrame:
    """Merge the sign-ups into the accounts table with `admit`, and return the stored accounts.

    Rejected sign-ups go to `refused_signups`. A valid one is rejected as 'name_taken' unless it exactly
    matches the stored account, so reprocessing the same sign-ups adds no rejections.
    """
    accounts = KeyedTable(schema, ACCOUNTS).create()
    admit(accounts, signups)
    requests = _build_account_requests(signups)
    join_keys = [name for name in requests.columns if name != SEQ]
    unmatched_requests = skew_lookup_join(
        requests.distinct(),
        accounts.read().select(*join_keys),
        join_keys,
        "left_anti",
        count_on=requests,
    )
    name_conflicts = unmatched_requests.selectExpr(
        SEQ, "created_at AS ts", "username", "email", "'name_taken' AS verdict"
    )
    KeyedTable(schema, REJECTED_SIGNUPS).upsert(
        invalid_forms(signups).unionByName(name_conflicts)
    )
    return accounts.read()


def find_schema_collisions(accounts: DataFrame, signups: DataFrame) -> DataFrame:
    """Return the account and sign-up usernames whose derived schema name collides with another username's.

    Usernames are deduplicated first, so window partitions grow only with actual collisions.
    """
    usernames = accounts.selectExpr("username", "true AS has_account").union(
        signups.selectExpr("username", "false")
    )
    return (
        usernames.filter(is_filled("username"))
        .groupBy("username")
        .agg(bool_or("has_account").alias("has_account"))
        .withColumn("schema_name", tenant_schema(col("username")))
        .withColumn("sharing_names", count("*").over(Window.partitionBy("schema_name")))
        .filter(col("sharing_names") > 1)
        .select("username", "schema_name", "sharing_names", "has_account")
    )
