"""Small synthetic corpora and pure-Python reference implementations of the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from itertools import combinations, groupby

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lessonlake.expected import expected_sql
from lessonlake.sources.tables import table_path
from tests.compare import assert_rows_equal

SYLLABLES = ["an", "be", "che", "dö", "el", "fa", "ñu", "gé", "ka", "we", "Zu", "語"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE\x0bTwo\x0c",
    "a\xa0b c",
    "😀 ▁ \x00",
    "x" * 3_000,
    "ab " * 700,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bytes copies copy doc draw ids label node origin part place plan pool rank removed_spans repeats row score size "
    "source_text start target variant"
).split()


def table(
    spark: SparkSession, rows: Sequence[tuple], ddl: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from `rows`, coalesced to at most two partitions."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def edited(rng: random.Random, original: Sequence[str], num_edits: int) -> list[str]:
    """Return a copy of `original` with random word substitutions, deletions and insertions."""
    result = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(result) + 1)
        result[position : position + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return result


def generate_corpus(seed: int = 0) -> list[tuple[int | None, str | None]]:
    """Generate exact and near duplicates, a shared passage, long and edge-case texts, and null and duplicate keys."""
    rng = random.Random(seed)
    passage = words(rng, 25)
    popular_doc = words(rng, 90)
    long_doc = words(rng, 4_000)
    docs = [words(rng, rng.randint(1, 120)) for _ in range(40)]
    docs += [edited(rng, doc, rng.randint(0, 2)) for doc in docs[:25]]
    docs += [edited(rng, popular_doc, rng.randint(0, 4)) for _ in range(45)]
    docs += [words(rng, rng.randint(0, 9)) + passage + words(rng, 3) for _ in range(20)]
    texts = [
        *map(" ".join, [*docs, long_doc, edited(rng, long_doc, 30), passage * 3]),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    rows = list(zip(rng.sample(range(-50, 10**15), len(texts)), texts, strict=True))
    return [*rows, *rows[:3], (None, " ".join(popular_doc)), (None, None)]


def shingles(text: str | None) -> set[tuple[bytes, ...]]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, min(len(tokens), 1)))
    }


def find_similar_pairs(
    rows: Sequence[tuple], threshold_pct: int = 80
) -> dict[tuple[str, str], float]:
    """Return the Jaccard similarity of each pair of distinct texts that meets the threshold."""
    shingle_sets = {text: shingles(text) for _, text in rows if shingles(text)}
    sizes = {
        (a, b): (
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(shingle_sets, 2)
    }
    return {
        pair: overlap / union
        for pair, (overlap, union) in sizes.items()
        if 100 * overlap >= threshold_pct * union
    }


def components(rows: Sequence[tuple]) -> list[tuple]:
    """Return each row's key, shingle count, and the minimum key in its connected component."""
    groups = {text: {text} for _, text in rows if shingles(text)}
    for left, right in find_similar_pairs(rows):
        merged = groups[left] | groups[right]
        groups |= dict.fromkeys(merged, merged)

    def get_min_key(group: set[str]) -> int | None:
        return min(
            (key for key, text in rows if text in group and key is not None),
            default=None,
        )

    return [
        (key, len(shingles(text)), get_min_key(groups[text]) if text in groups else key)
        for key, text in rows
    ]


def remove_duplicate_spans(
    rows: Sequence[tuple], window_bytes: int = 100
) -> list[tuple]:
    """Return each row's key, removed byte spans and remaining segments."""
    seen, results = set(), {}
    for key, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_bytes + 1):
            if data[start : start + window_bytes] in seen:
                removal_mask[start : start + window_bytes] = b"\1" * window_bytes
            seen.add(data[start : start + window_bytes])
        runs = [
            (is_removed, list(offsets))
            for is_removed, offsets in groupby(
                range(len(data)), removal_mask.__getitem__
            )
        ]
        spans = [
            (offsets[0], offsets[-1] + 1) for is_removed, offsets in runs if is_removed
        ]
        results[key, text] = spans, [
            data[offsets[0] : offsets[-1] + 1]
            for is_removed, offsets in runs
            if not is_removed
        ]
    return [(key, *results[key, text]) for key, text in rows]


def assert_matches_sql(
    spark: SparkSession, data_dir: str, query: Callable, table_name: str
) -> None:
    """Assert that a query over one corpus table returns the same columns and rows as its reference SQL."""
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW {table_name} AS FROM '{table_path(data_dir, table_name)}'"
        )
        expected = connection.sql(expected_sql(query))
        actual_df = query(spark, data_dir)
        assert actual_df.columns == expected.columns
        assert_rows_equal(actual_df, expected.fetchall())
