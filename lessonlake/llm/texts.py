"""Vectorized tokenization and shingling for batches of texts stored in a single UTF-8 byte array."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lessonlake.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    chunk_ranges,
)

# Word regex for SQL functions. Matches the same words as `Texts.words`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5
SLICE_BYTES = 2 << 20


def slices(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that `column` holds at most `max_bytes` bytes or a single value, to bound task memory."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in chunk_ranges(sizes_to_offsets(lengths), max_bytes):
            yield batch.slice(start, stop - start)


def is_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one byte buffer, where text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Create a view of an Arrow string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """Each text's length in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        """View the texts as an Arrow column."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def parts(self, max_bytes: int) -> Iterator[Texts]:
        """Yield consecutive chunks of texts, each holding at most `max_bytes` bytes or a single text."""
        for start, stop in chunk_ranges(self.offsets, max_bytes):
            offsets = self.offsets[start : stop + 1]
            yield Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def lower(self) -> Texts:
        """Lower-case ASCII letters only."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data | is_upper * np.uint8(0x20), self.offsets)

    def words(self) -> tuple[Texts, np.ndarray]:
        """Split on whitespace, returning all words in order and each text's offset into them."""
        is_word_byte = ~is_blank(self.data)
        inside_word = np.zeros(len(is_word_byte) + 1, bool)
        inside_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        inside_word[self.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~inside_word[:-1])
        inclusive_ends = np.flatnonzero(is_word_byte & ~inside_word[1:])
        return Texts(
            self.data[is_word_byte], sizes_to_offsets(inclusive_ends - starts + 1)
        ), np.searchsorted(starts, self.offsets)

    def distinct(self) -> tuple[Texts, np.ndarray]:
        """Return the distinct texts in order of first appearance, and each text's index into them."""
        encoded = self.to_arrow().dictionary_encode()
        return Texts.of(encoded.dictionary), encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each text."""
        packed_bytes = uint64_windows(self.data)
        starts = self.offsets[:-1]
        sizes = self.sizes

        def hash_block(start: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            bytes_left = bytes_left.view(np.uint64)
            return mix64(
                (packed_bytes[start] << 64 - 8 * np.minimum(bytes_left, 8))
                + bytes_left * GOLDEN_RATIO_64
            )

        hashes = hash_block(starts, sizes)
        long_text_idx = np.flatnonzero(sizes > 8)
        extra_blocks = (sizes[long_text_idx] - 1) // 8
        text_idx = np.repeat(long_text_idx, extra_blocks)
        block_offsets = 8 * concat_ranges(1, extra_blocks)
        np.add.at(
            hashes,
            text_idx,
            hash_block(
                starts[text_idx] + block_offsets, sizes[text_idx] - block_offsets
            ),
        )
        return hashes


def shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle of `width` lower-cased words, and the shingle count per text.

    A text with fewer than `width` words yields a single shingle, and a text with no words yields none.
    """
    words, offsets = texts.lower().words()
    word_counts = np.diff(offsets)
    padded_starts = offsets[:-1] + width * np.arange(len(texts))
    padded_hashes = np.zeros(len(words) + width * (len(texts) + 1), np.uint64)
    padded_hashes[concat_ranges(padded_starts, word_counts)] = words.hashes()
    shingle_hashes = np.zeros(len(padded_hashes) - width, np.uint64)
    for shift in range(width):
        shingle_hashes *= GOLDEN_RATIO_64
        shingle_hashes += padded_hashes[shift : shift + len(shingle_hashes)]
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return (
        mix64(shingle_hashes[concat_ranges(padded_starts, shingle_counts)]),
        shingle_counts,
    )


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, and the distinct count per text."""
    hashes, shingle_counts = shingles(texts, width)
    offsets = sizes_to_offsets(shingle_counts).tolist()
    for start, end in zip(offsets, offsets[1:], strict=False):
        hashes[start:end].sort()
    distinct_idx, _ = find_runs(hashes, parent_indices(shingle_counts))
    return hashes[distinct_idx], np.diff(np.searchsorted(distinct_idx, offsets))
