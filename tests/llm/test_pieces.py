"""Tests for n-best SentencePiece segmentation against brute-force enumeration, and for lossless round trips."""

from __future__ import annotations

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql.functions import array, col, concat, posexplode, transform

from lessonlake.llm.piece_lattice import SCORE_SCALE, segment
from lessonlake.llm.pieces import DEFAULT_MODEL, PieceCodec, alternative_ids
from lessonlake.llm.texts import Texts
from tests.compare import assert_rows_equal
from tests.llm.corpora import generate_corpus, table, with_conflicting_columns


@pytest.fixture(scope="module")
def codec(spark, tokenizer_dir):
    return PieceCodec(spark, str(tokenizer_dir / DEFAULT_MODEL))


def all_segmentations(vocabulary, text):
    piece_to_id = {
        piece: piece_id
        for piece_id, piece in enumerate(vocabulary.pieces.to_arrow().to_pylist())
    }
    piece_to_id = {
        piece: piece_id
        for piece, piece_id in piece_to_id.items()
        if piece_id not in vocabulary.byte_pieces
    }

    def segment_suffix(suffix):
        if not suffix:
            return [()]
        prefixes = {size: suffix[:size].encode() for size in range(1, len(suffix) + 1)}
        heads = {
            size: (piece_to_id[prefix],)
            for size, prefix in prefixes.items()
            if prefix in piece_to_id
        }
        heads.setdefault(1, tuple(vocabulary.byte_pieces[list(suffix[0].encode())]))
        return [
            head + tail
            for size, head in heads.items()
            for tail in segment_suffix(suffix[size:])
        ]

    return {
        ids: vocabulary.scores[list(ids)].sum() / SCORE_SCALE
        for ids in segment_suffix(f" {text}")
    }


@pytest.mark.parametrize(
    "text", ["a", "nation", "to be to be", "a b c d e f g", "x   é\n𓀀", "aaaaaaaaa"]
)
def test_segment_returns_n_best_in_score_order(codec, text):
    expected = all_segmentations(codec.vocabulary, text)
    for n_best in (1, 3, 25):
        best = segment(codec.vocabulary, Texts.of(pa.array([text])), n_best)
        actual = {tuple(best.ids): best.scores[0]}
        for alternative in best.alternatives[0]:
            ids = best.ids.tolist()
            for edit in reversed(alternative["edits"]):
                ids[edit["start"] : edit["start"] + edit["length"]] = edit["ids"]
            actual[tuple(ids)] = alternative["score"]
        assert actual.items() <= expected.items()
        assert list(actual.values()) == sorted(expected.values(), reverse=True)[:n_best]


def test_segmentations_round_trip_through_codec_and_sentencepiece(
    spark, codec, tokenizer_dir
):
    reference = sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_dir / DEFAULT_MODEL)
    )
    docs_df = with_conflicting_columns(
        table(spark, [*generate_corpus(), (0, "  <s> two  spaces ")])
    ).withColumn("said", col("text"))
    alternatives = transform(
        "alternatives", lambda alternative: alternative_ids(col("ids"), alternative)
    )
    exploded_df = codec.encode(docs_df).select(
        "*", posexplode(concat(array("ids"), alternatives)).alias("number", "pieces")
    )
    rows = exploded_df.select(
        "said", "pieces", codec.decode("pieces"), "round_trip", "source_text", "number"
    ).collect()
    assert sum(row.number == 0 for row in rows) == len(generate_corpus()) + 1
    for text, ids, decoded, round_trip, passthrough, _ in rows:
        assert (decoded, reference.decode(ids), round_trip, passthrough) == (
            text or "",
            text or "",
            True,
            "mine",
        )


def test_codec_handles_null_empty_and_invalid_input(spark, codec):
    assert_rows_equal(
        codec.encode(table(spark, [(1, None), (2, "")])),
        [(doc_id, [], 0.0, True, []) for doc_id in (1, 2)],
    )
    assert codec.encode(table(spark, [])).isEmpty()
    ids_df = table(
        spark, [(None,), ([],), ([1, None, -5, 10**6, 2],)], "ids array<int>"
    )
    assert_rows_equal(ids_df.select(codec.decode("ids")), [("",)] * 3)
