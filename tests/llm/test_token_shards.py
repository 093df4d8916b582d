"""Tests for wavelet matrices and token shards against plain arrays and reference tokenizer IDs."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from lessonlake.llm import byte_bpe
from lessonlake.llm.texts import Texts
from lessonlake.llm.token_shards import DEFAULT_TOKENIZER, Shard, TokenCorpus
from lessonlake.llm.wavelet_matrix import WaveletMatrix
from lessonlake.session import session_options
from tests.compare import assert_rows_equal
from tests.llm.corpora import generate_corpus, table, with_conflicting_columns

WHITESPACE_CHARS = (
    "  \n\t\r\x0b\x1c\x85\xa0\N{EM SPACE}\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}"
)
FRAGMENTS = [*WHITESPACE_CHARS, *".,'aé7語", "'s", "the", "...", "<|endoftext|>"]


@pytest.mark.parametrize(
    ("size", "values"), [(0, 1), (5, 1), (64, 2), (129, 7), (2_000, 300), (300, 70_000)]
)
def test_access_rank_and_select_match_plain_array(size, values):
    sequence = np.random.default_rng(0).integers(0, values, size).astype(np.uint32)
    matrix = WaveletMatrix.of(sequence)
    assert (
        matrix.access(np.arange(size)).tolist()
        == matrix.values().tolist()
        == sequence.tolist()
    )
    for value in set(sequence[:20].tolist()):
        positions = np.flatnonzero(sequence == value)
        assert matrix.rank(value, np.arange(size + 1)).tolist() == [
            0,
            *np.cumsum(sequence == value),
        ]
        assert (
            matrix.select(value, np.arange(len(positions))).tolist()
            == positions.tolist()
        )


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_word_caching_preserves_token_ids(tokenizer_dir, monkeypatch, name):
    monkeypatch.setattr(byte_bpe, "MEMO_BYTES", 30_000)
    tokenizer_json = (tokenizer_dir / name).read_text(encoding="utf-8")
    rng = random.Random(0)
    encoder = byte_bpe.WordCachingEncoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    for _ in range(4):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(500)
        ]
        ids, offsets = encoder.encode(Texts.of(pa.array(texts)))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_corpus_reads_counts_and_searches_shards(spark, tokenizer_dir, tmp_path):
    reference = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_TOKENIZER))
    rows = generate_corpus()[:-1]
    corpus_dir = tmp_path / "a b"
    token_stream, documents = [], []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 70_000]
        documents.append(
            (doc_id, len(token_stream), len(ids), np.array(ids, "<u4").tobytes())
        )
        token_stream += [(doc_id, offset, token) for offset, token in enumerate(ids)]
    ids = [token for *_, token in token_stream]

    with session_options(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "2"},
    ):
        TokenCorpus.write(
            with_conflicting_columns(table(spark, rows)),
            str(corpus_dir),
            70_000,
            shard_text_bytes=40_000,
        )
    # Simulate a partial shard left behind by a task on a lost executor.
    (corpus_dir / "shards" / "000000-0000-unfinished.wm").write_bytes(b"half")
    corpus = TokenCorpus(spark, str(corpus_dir))
    assert corpus.manifest.count() > 2
    assert_rows_equal(corpus.documents(), documents)
    assert_rows_equal(corpus.tokens(9_000, 30_000), list(enumerate(ids))[9_000:30_000])
    query_tokens = [70_000, ids[50], 60_000]
    assert_rows_equal(
        corpus.counts(query_tokens),
        [(token, ids.count(token)) for token in query_tokens],
    )
    match_positions = [
        position
        for position in range(len(ids))
        if ids[position : position + 2] == ids[50:52]
    ]
    assert_rows_equal(
        corpus.occurrences(ids[50:52]),
        [(*token_stream[position][:2], position) for position in match_positions],
    )

    shard_bytes = Path(corpus_dir, "shards", corpus.manifest.first().file).read_bytes()
    assert len(shard_bytes) < 2 * Shard.from_bytes(shard_bytes).matrix.size
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(
            shard_bytes[:-9] + bytes([shard_bytes[-9] ^ 1]) + shard_bytes[-8:]
        )


def test_empty_input_writes_empty_corpus_and_rejects_overwrite(
    spark, tokenizer_dir, tmp_path
):
    assert TokenCorpus.write(table(spark, []), str(tmp_path), 2).documents().isEmpty()
    with pytest.raises(FileExistsError):
        TokenCorpus.write(table(spark, [(1, "a")]), str(tmp_path), 2)
