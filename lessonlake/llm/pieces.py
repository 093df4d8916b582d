"""SentencePiece encoding with N-best segmentations, and decoding. Neither requires a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    concat,
    make_valid_utf8,
    reverse,
    size,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lessonlake.llm.arrays import from_list_array, chunk_ranges, to_list_array
from lessonlake.llm.frames import text_or_empty, unique_column_name
from lessonlake.llm.memory import with_memory_release
from lessonlake.llm.piece_lattice import Vocabulary, segment
from lessonlake.llm.tables import read_tokenizer_file
from lessonlake.llm.texts import SLICE_BYTES, Texts, slices

DEFAULT_MODEL = "piece_bpe_32k.model"
N_BEST = 4

# A lattice uses about 100 times as much memory as its input text.
_LATTICE_TEXT_BYTES = 1 << 20

_ENCODED_SCHEMA = """
    ids array<int>, score double, round_trip boolean,
    alternatives array<struct<score: double, edits: array<struct<start: int, length: int, ids: array<int>>>>>
"""


class PieceCodec:
    """Encoder and decoder for a SentencePiece model file, by default `DEFAULT_MODEL` in `TOKENIZER_DIR`.

    A segmentation's score is the sum of its pieces' log probabilities. With a BPE model, the best segmentation can
    differ from the SentencePiece library's greedy merges, but the library still decodes it to the same text.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.vocabulary = Vocabulary.parse(
            read_tokenizer_file(spark, path, DEFAULT_MODEL)
        )

    def encode(
        self, docs: DataFrame, n_best: int = N_BEST, text: str = "text"
    ) -> DataFrame:
        """Replace the text column with `ids`, `score`, `round_trip` and `alternatives`, overwriting any that exist.

        `ids` is the best segmentation, and `round_trip` is true if it decodes to the original text. `alternatives`
        holds up to `n_best - 1` next-best segmentations, best first. Each is stored as a score and a few edits to
        `ids` to avoid duplicating long texts; use `alternative_ids` to expand it. Ties are broken deterministically.

        A null text is treated as empty: it has no ids, a score of 0 and no alternatives. Out-of-vocabulary
        characters, including a literal SentencePiece whitespace marker, are encoded with byte fallback.
        """
        if n_best < 1:
            raise ValueError("n_best must be at least 1")
        vocabulary = self.vocabulary
        schema = StructType.fromDDL(_ENCODED_SCHEMA)
        input_col = unique_column_name(docs, "source_text")
        alternatives_type = to_arrow_schema(schema).field("alternatives").type

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, input_col, _LATTICE_TEXT_BYTES):
                texts = Texts.of(batch[input_col])
                passthrough = batch.drop_columns(input_col)
                best = segment(vocabulary, texts, n_best)
                round_trip = pc.equal(
                    vocabulary.decode(best.ids, best.offsets).to_arrow(),
                    texts.to_arrow(),
                )
                encoded = (
                    to_list_array(best.ids, best.offsets),
                    best.scores,
                    round_trip,
                    pa.array(best.alternatives, alternatives_type),
                )
                yield pa.record_batch(
                    [*passthrough.columns, *encoded],
                    names=passthrough.column_names + schema.names,
                )

        df = docs.withColumn(input_col, make_valid_utf8(text_or_empty(text))).drop(
            text, *schema.names
        )
        return df.mapInArrow(
            with_memory_release(encode_batches),
            StructType(df.drop(input_col).schema.fields + schema.fields),
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of piece ids to text, skipping control ids, nulls and out-of-range ids."""
        vocabulary = self.vocabulary

        @arrow_udf("binary")
        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            values, offsets = from_list_array(id_lists)
            decoded_chunks = [pa.array([], pa.binary())]
            for start, stop in chunk_ranges(offsets, SLICE_BYTES):
                chunk = values[offsets[start] : offsets[stop]]
                valid_idx = np.flatnonzero(
                    (chunk >= 0) & (chunk < len(vocabulary.pieces))
                )
                bounds = np.searchsorted(
                    valid_idx, offsets[start : stop + 1] - offsets[start]
                )
                decoded_chunks.append(
                    vocabulary.decode(chunk[valid_idx].astype(np.int32), bounds)
                    .to_arrow()
                    .cast(pa.binary())
                )
            return pa.concat_arrays(decoded_chunks)

        return make_valid_utf8(decode_pieces(ids).cast("string"))


def alternative_ids(ids: Column, alternative: Column) -> Column:
    """Reconstruct the full segmentation for one of a row's `alternatives` by applying its edits to `ids`."""

    def apply_edit(acc: Column, edit: Column) -> Column:
        suffix = F.slice(acc, edit.start + edit.length + 1, size(acc))
        return concat(F.slice(acc, 1, edit.start), edit.ids, suffix)

    return aggregate(reverse(alternative.edits), ids, apply_edit)
