"""Tests for Python worker memory usage in a pipeline stage. The texts are synthetic strings of random letters."""

from __future__ import annotations

import json
import os
import re
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import count_if

import corpus_pipeline
from lessonlake.llm import pieces
from lessonlake.llm.texts import slices
from lessonlake.session import create_empty_df, session_options

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
BATCH_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.skipif(
    sys.platform != "linux", reason="a process's memory is read from /proc"
)
def test_worker_receives_small_batches_and_releases_memory(
    spark, tokenizer_dir, tmp_path, monkeypatch
):
    report_path = tmp_path / "worker.json"

    def get_anon_rss_bytes(pid):
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path(f"/proc/{pid}/status").read_text())[
                    1
                ]
            )
            << 10
        )

    def instrumented_slices(batches, *args):
        initial_rss = get_anon_rss_bytes(os.getpid())
        batch_sizes = []
        for batch in batches:
            batch_sizes.append(batch.nbytes)
            yield from slices([batch], *args)
        report_path.write_text(json.dumps([os.getpid(), initial_rss, batch_sizes]))

    monkeypatch.setattr(pieces, "slices", instrumented_slices)
    spark.conf.unset(BATCH_OPTION)
    letters = np.random.default_rng(1).choice(
        np.frombuffer(b"etaoinshrdlu  ", np.uint8), (50, 4_000)
    )
    rows = [
        (key, letters[key % 50].tobytes().decode(), "en", "src0", 4_000)
        for key in range(3_000)
    ]
    encoded_df = corpus_pipeline.encode_pieces(
        spark, spark.createDataFrame(rows, DOCUMENT_COLUMNS).repartition(1), ""
    )
    assert encoded_df.agg(count_if("round_trip")).collect()[0][0] == len(rows)

    worker_pid, initial_rss, batch_sizes = json.loads(report_path.read_text())
    assert sum(batch_sizes) > 12_000_000 and max(batch_sizes) < 5_000_000
    assert get_anon_rss_bytes(worker_pid) - initial_rss < 30 << 20


def test_preserves_configured_session_batch_limit(spark, tokenizer_dir):
    with session_options(spark, {BATCH_OPTION: "1m"}):
        corpus_pipeline.encode_pieces(
            spark, create_empty_df(spark, DOCUMENT_COLUMNS), ""
        )
        assert spark.conf.get(BATCH_OPTION) == "1m"
