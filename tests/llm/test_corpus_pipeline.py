"""End-to-end pipeline tests that check each stage against its own input. The injected documents are synthetic."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from lessonlake.llm.pieces import PieceCodec
from lessonlake.llm.tables import read_corpus_table
from lessonlake.sources.scratch import stage
from lessonlake.sources.tables import table_path
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    components,
    table,
    with_conflicting_columns,
    remove_duplicate_spans,
)

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_full_output_of_previous_stage(
    spark, sample_dir, tokenizer_dir
):
    edge_case_rows = [
        (key, text, None, None, None)
        for key, text in enumerate(EDGE_CASE_TEXTS, 10_000)
    ]
    injected_rows = [
        (-1, "What a worthless, stupid idiot.", "en", "src0", 31),
        (None, "keyless", None, "src0", 7),
    ]
    sample_df = read_corpus_table(spark, sample_dir, "documents").filter("doc_id < 300")
    docs_df, stage_outputs = (
        with_conflicting_columns(
            sample_df.union(
                table(
                    spark,
                    [*edge_case_rows, *edge_case_rows, *injected_rows],
                    DOCUMENT_COLUMNS,
                )
            )
        ),
        [],
    )
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, sample_dir))
        assert (
            docs_df.dtypes == sample_df.dtypes
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
        stage_outputs.append(
            [tuple(row) for row in docs_df.select("doc_id", "text").collect()]
        )
    filtered, deduped, span_deduped, mixed = stage_outputs

    assert (
        -1 not in dict(filtered)
        and {row[:2] for row in edge_case_rows} <= set(filtered)
        and len(filtered) > 240
    )
    representatives = {
        row
        for row, (key, _, min_key) in zip(filtered, components(filtered), strict=True)
        if key == min_key
    }
    assert Counter(deduped) == Counter(representatives)
    expected = [
        (
            key,
            (
                "".join(segment.decode(errors="ignore") for segment in segments)
                if spans
                else text
            ),
        )
        for (_, text), (key, spans, segments) in zip(
            deduped, remove_duplicate_spans(deduped), strict=True
        )
        if segments or not spans
    ]
    assert Counter(span_deduped) == Counter(expected) != Counter(deduped)
    assert set(mixed) < set(span_deduped) and max(Counter(mixed).values()) == 3

    encoded_df = corpus_pipeline.STAGES[-1][1](
        spark, with_conflicting_columns(docs_df), sample_dir
    )
    assert_rows_equal(
        encoded_df.select("doc_id", PieceCodec(spark).decode("ids")),
        [(key, text or "") for key, text in mixed],
    )


def test_empty_tables_pass_through_all_stages(spark, tokenizer_dir, tmp_path):
    for name, ddl in {
        "documents": DOCUMENT_COLUMNS,
        "labels": "doc_id long, toxic int",
    }.items():
        table(spark, [], ddl).write.parquet(table_path(tmp_path, name))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
