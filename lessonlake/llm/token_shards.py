"""Store a tokenized corpus as binary wavelet matrix shards that support random access, counting and search.

A corpus folder contains `shards/*.wm` and a Parquet `manifest` that records their order. Each task attempt
writes uniquely named files, and only files in the committed manifest belong to the corpus. A lost executor can
therefore leave orphan files, but cannot corrupt the corpus. The folder must also be accessible to Arrow.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)

from lessonlake.llm.arrays import sizes_to_offsets
from lessonlake.llm.byte_bpe import WordCachingEncoder
from lessonlake.llm.frames import (
    interim_tables,
    text_or_empty,
    with_exclusive_prefix_sum,
)
from lessonlake.llm.tables import read_tokenizer_file
from lessonlake.llm.texts import Texts, slices
from lessonlake.llm.wavelet_matrix import WaveletMatrix
from lessonlake.sources.files import exists, qualify_path

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SHARD_TEXT_BYTES = 10 << 20

_MAGIC = b"TOKENWM1"
_HEADER = "<8sqqq"


@dataclass(frozen=True)
class Shard:
    """A shard of consecutive documents. Document `i` spans token positions `[offsets[i], offsets[i + 1])`.

    Tokens are dictionary-encoded: the matrix stores indices into `alphabet`, the shard's ids by descending frequency.
    This needs fewer bit planes than raw ids and leaves the high planes sparse, so they compress well.
    """

    keys: pa.Array
    offsets: np.ndarray
    alphabet: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def of(cls, keys: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> Shard:
        """Build a shard from document keys, token ids and document offsets."""
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        codes = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        codes[alphabet] = np.arange(len(alphabet))
        return cls(keys, offsets, alphabet.astype("<u4"), WaveletMatrix.of(codes[ids]))

    def to_bytes(self) -> bytes:
        """Serialize the shard as a single checksummed Zstandard frame. All numbers are little-endian.

        The header holds the magic bytes and the counts of documents, distinct ids and bit planes (int64). The body holds
        the keys (int64), null mask (one byte per key), offsets (int64), alphabet (uint32) and planes, highest bit first.
        """
        header = struct.pack(
            _HEADER, _MAGIC, len(self.keys), len(self.alphabet), len(self.matrix.planes)
        )
        keys = self.keys.fill_null(0).to_numpy()
        null_mask = self.keys.is_null().to_numpy(zero_copy_only=False)
        columns = (
            keys.astype("<i8"),
            null_mask,
            self.offsets.astype("<i8"),
            self.alphabet,
        )
        payload = b"".join(
            [header, *(column.tobytes() for column in columns), *self.matrix.planes]
        )
        return zstandard.ZstdCompressor(level=1, write_checksum=True).compress(payload)

    @classmethod
    def from_bytes(cls, data: bytes) -> Shard:
        """Deserialize a shard written by `to_bytes`. Raises an error if the data is corrupt."""
        reader = pa.BufferReader(zstandard.decompress(data))
        magic, num_docs, alphabet_size, num_planes = struct.unpack(
            _HEADER, reader.read(struct.calcsize(_HEADER))
        )
        if magic != _MAGIC:
            raise ValueError("Not a token shard")
        layout = (
            ("<i8", num_docs),
            ("?", num_docs),
            ("<i8", num_docs + 1),
            ("<u4", alphabet_size),
        )
        keys, null_mask, offsets, alphabet = (
            np.frombuffer(reader.read(np.dtype(dtype).itemsize * count), dtype)
            for dtype, count in layout
        )
        size = int(offsets[-1])
        matrix = WaveletMatrix(
            [reader.read(-(-size // 8)) for _ in range(num_planes)], size
        )
        return cls(pa.array(keys, mask=null_mask), offsets, alphabet, matrix)

    def count(self, token: int) -> int:
        """Count the occurrences of a token id."""
        end = np.array([self.matrix.size])
        return sum(
            int(self.matrix.rank(int(code), end)[0])
            for code in np.flatnonzero(self.alphabet == token)
        )

    def find(self, phrase: Sequence[int]) -> np.ndarray:
        """Return the start positions of a token id sequence, excluding matches that cross a document boundary.

        Uses `select` on the rarest id to find candidates, then `access` to verify them.
        """
        count, rarest_index = min(
            (self.count(token), index) for index, token in enumerate(phrase)
        )
        starts = (
            self.matrix.select(
                int((self.alphabet == phrase[rarest_index]).argmax()), np.arange(count)
            )
            - rarest_index
        )
        starts = starts[starts >= 0]
        starts = starts[
            starts + len(phrase)
            <= self.offsets[np.searchsorted(self.offsets, starts, "right")]
        ]
        for index, token in enumerate(phrase):
            starts = starts[self.alphabet[self.matrix.access(starts + index)] == token]
        return starts


class TokenCorpus:
    """A stored corpus. Token positions are zero-based and run across all documents in ascending key order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = qualify_path(spark, folder)
        self.manifest = spark.read.parquet(f"{self.folder}/manifest")

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        end_id: int,
        *,
        tokenizer: str | None = None,
        shard_text_bytes: int = SHARD_TEXT_BYTES,
        key: str = "doc_id",
        text: str = "text",
    ) -> TokenCorpus:
        """Tokenize each full text, append `end_id`, and write to a folder that must not already contain a corpus.

        `tokenizer` is a Hugging Face `tokenizers` file, by default `DEFAULT_TOKENIZER` in `TOKENIZER_DIR`.
        A null text is treated as empty and yields only `end_id`. Null keys sort last. Every row is a document, and rows
        with duplicate keys are ordered by text hash. Each shard covers up to `shard_text_bytes` of unsplit texts.
        """
        spark = docs.sparkSession
        folder = qualify_path(spark, folder)
        if exists(spark, f"{folder}/manifest"):
            raise FileExistsError(f"{folder} already holds a corpus")
        tokenizer_json = read_tokenizer_file(
            spark, tokenizer, DEFAULT_TOKENIZER
        ).decode()
        tokenizer_broadcast = spark.sparkContext.broadcast(
            {"definition": tokenizer_json}
        )
        df = docs.select(
            col(key).cast("long").alias("key"), text_or_empty(text).alias("text")
        )
        sort_keys = [asc_nulls_last("key"), xxhash64("text")]
        df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        df = df.withColumns(
            {"task": spark_partition_id(), "text": make_valid_utf8("text")}
        )
        writer = partial(
            _write_shards,
            tokenizer_broadcast,
            end_id,
            f"{folder}/shards",
            shard_text_bytes,
        )
        with interim_tables(spark) as materialize:
            shards_df = materialize(
                df.mapInArrow(
                    writer,
                    "task long, number long, file string, documents long, tokens long",
                )
            )
            manifest_df = with_exclusive_prefix_sum(
                shards_df, ["task", "number"], col("tokens"), "start"
            )
            manifest_df.select("file", "start", "tokens", "documents").write.parquet(
                f"{folder}/manifest"
            )
        return cls(spark, folder)

    def documents(
        self, summarise: Callable[[np.ndarray], int] | None = None
    ) -> DataFrame:
        """Read `(doc_id, start, n_tokens, ids)` from the shards, with `ids` packed as little-endian uint32.

        If `summarise` is given, `ids` instead holds its result for each document's token ids, such as a checksum.
        """

        def read_documents(shard: Shard, start: int) -> dict:
            ids, offsets = shard.alphabet[shard.matrix.values()], shard.offsets
            if summarise:
                ids = np.array(
                    [
                        summarise(doc_tokens)
                        for doc_tokens in np.split(ids, offsets[1:-1])
                    ],
                    np.int64,
                )
            else:
                ids = (
                    Texts(ids.view(np.uint8), 4 * offsets).to_arrow().cast(pa.binary())
                )
            return {
                "doc_id": shard.keys,
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": ids,
            }

        schema = f"doc_id long, start long, n_tokens long, ids {'long' if summarise else 'binary'}"
        return self._each_shard(self.manifest, read_documents, schema)

    def tokens(self, first: int, stop: int) -> DataFrame:
        """Return `(position, id)` for positions in `[first, stop)`, reading only the shards that overlap the range."""

        def read_tokens(shard: Shard, start: int) -> dict:
            positions = np.arange(
                max(first - start, 0), min(stop - start, shard.matrix.size)
            )
            return {
                "position": start + positions,
                "id": np.int64(shard.alphabet[shard.matrix.access(positions)]),
            }

        pruned_manifest_df = self.manifest.filter(
            (col("start") < stop) & (col("start") + col("tokens") > first)
        )
        return self._each_shard(
            pruned_manifest_df, read_tokens, "position long, id long"
        )

    def counts(self, ids: Sequence[int]) -> DataFrame:
        """Return `(id, count)` for the given token ids, using only rank queries."""
        unique_ids = np.unique(np.array(ids, np.int64))

        def count_tokens(shard: Shard, _: int) -> dict:
            return {
                "id": unique_ids,
                "count": np.array(
                    [shard.count(token) for token in unique_ids], np.int64
                ),
            }

        counts_df = self._each_shard(self.manifest, count_tokens, "id long, count long")
        return counts_df.groupBy("id").agg(F.sum("count").alias("count"))

    def occurrences(self, phrase: Sequence[int]) -> DataFrame:
        """Return `(doc_id, offset, position)` for the start of each match of a non-empty id sequence within a document."""
        if not phrase:
            raise ValueError("The phrase needs at least one id")

        def find_matches(shard: Shard, start: int) -> dict:
            matches = shard.find(phrase)
            doc_idx = np.searchsorted(shard.offsets, matches, "right") - 1
            return {
                "doc_id": shard.keys.take(doc_idx),
                "offset": matches - shard.offsets[doc_idx],
                "position": start + matches,
            }

        return self._each_shard(
            self.manifest, find_matches, "doc_id long, offset long, position long"
        )

    def _each_shard(
        self,
        manifest_df: DataFrame,
        process_shard: Callable[[Shard, int], dict],
        schema: str,
    ) -> DataFrame:
        folder = f"{self.folder}/shards"

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, path = _resolve_filesystem(folder)
            for batch in batches:
                for entry in batch.to_pylist():
                    with file_system.open_input_stream(
                        f"{path}/{entry['file']}"
                    ) as file:
                        yield pa.record_batch(
                            process_shard(Shard.from_bytes(file.read()), entry["start"])
                        )

        num_partitions = max(
            4 * manifest_df.sparkSession.sparkContext.defaultParallelism,
            manifest_df.count() // 32,
        )
        return manifest_df.repartition(num_partitions, "file").mapInArrow(
            read_shards, schema
        )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path, which is not percent-encoded, to an Arrow file system and path."""
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return FileSystem.from_uri("/" + path.lstrip("/"))
    return FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else folder)


def _write_shards(
    tokenizer_broadcast: Broadcast,
    end_id: int,
    folder: str,
    max_text_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Python workers cache broadcast values, so the encoder and its word cache are reused across tasks.
    state = tokenizer_broadcast.value
    for shard_index, batch in enumerate(slices(batches, "text", max_text_bytes)):
        if "encoder" not in state:
            state["encoder"] = WordCachingEncoder(state["definition"])
        ids, offsets = state["encoder"].encode(Texts.of(batch["text"]))
        ids = np.insert(
            ids.astype(np.promote_types(ids.dtype, np.min_scalar_type(end_id))),
            offsets[1:],
            end_id,
        )
        shard = Shard.of(batch["key"], ids, sizes_to_offsets(np.diff(offsets) + 1))

        (file_system, path), partition_id = (
            _resolve_filesystem(folder),
            batch["task"][0].as_py(),
        )
        filename = f"{partition_id:06}-{shard_index:04}-{uuid.uuid4().hex[:12]}.wm"
        file_system.create_dir(path)
        with file_system.open_output_stream(f"{path}/{filename}") as file:
            file.write(shard.to_bytes())
        entry = {
            "task": partition_id,
            "number": shard_index,
            "file": filename,
            "documents": len(batch),
            "tokens": len(ids),
        }
        yield pa.RecordBatch.from_pylist([entry])
