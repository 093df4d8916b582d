"""Exact substring deduplication across a corpus, using suffix arrays.

A window is a substring of `min_bytes` bytes. A suffix array of the whole corpus doesn't fit in one task, so
windows are first partitioned into buckets, called lanes, such that equal windows are always co-located:

1. A window's anchor is its minimizer: the smallest hash among its shorter substrings. Adjacent windows usually
   share it, and a window with a unique anchor can't be a duplicate. This step shuffles only anchors, not text.
2. The remaining windows are assigned a lane by the position where their anchor first occurs. A passage and its
   duplicates thus share a lane and are shuffled as long excerpts. Identical excerpts are deduplicated first.
3. Lanes are packed into blocks, and equal windows are adjacent in a block's suffix array.
4. A skewed lane, such as that of a very common line, is salted into pieces. The first occurrence of each window
   in a piece then goes through a second pass of the same steps, with the whole window's hash as its anchor.

Hashes are only used for partitioning. Duplicates are always confirmed by comparing the actual bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    inline,
    lag,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from lessonlake.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    chunk_ranges,
)
from lessonlake.llm.frames import (
    id_or_max,
    interim_tables,
    text_or_empty,
    unique_column_name,
)
from lessonlake.llm.memory import with_memory_release
from lessonlake.llm.suffix_array import suffix_array
from lessonlake.llm.texts import Texts, uint64_windows, slices
from lessonlake.operators.joins import skew_lookup_join
from lessonlake.sources.scratch import stage

MIN_BYTES = 100
LANE_BYTES = 128 << 10

_BLOCK_BYTES = 512 << 10
_HASH_BYTES = 64 << 10
_EXCERPT_WINDOWS = 2_048
_DOCUMENT_KEY = ["doc", "variant"]
_SOURCE_KEY = [*_DOCUMENT_KEY, "origin"]
_SPAN_COLUMNS = [*_DOCUMENT_KEY, "start", "stop"]


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    *,
    lane_bytes: int = LANE_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `removed_spans` and `kept_bytes` to every row, replacing any existing columns with those names.

    A byte of the UTF-8 encoded text is removed if it lies in a substring of `min_bytes` bytes that also starts
    earlier: in a document with a smaller `id_col`, or at a lower offset in the same one. `removed_spans` lists the
    maximal removed runs as `(start, stop)` byte offsets. `kept_bytes` is the rest; see `deduplicated_text`.
    `lane_bytes` bounds the work per task and never changes the result.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as one document
    and get the same result. Different texts with the same id are ordered by their hash.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    content = text_or_empty(text_col).cast("binary")
    doc_key = [id_or_max(id_col).alias("doc"), F.hash(content).alias("variant")]
    sources = docs.select(*doc_key, lit(0).alias("origin"), content.alias("bytes"))
    with interim_tables(docs.sparkSession) as materialize:
        spans = stage(
            _merge_spans(
                _find_duplicate_spans(sources, min_bytes, lane_bytes, materialize)
            )
        )

    temp_col = unique_column_name(docs, "repeats")
    doc_spans = col(temp_col)
    join_condition = (doc_key[0] == doc_spans.doc) & (doc_key[1] == doc_spans.variant)
    joined = docs.join(
        spans.select(struct("*").alias(temp_col)), join_condition, "left"
    )
    removed_spans = coalesce(doc_spans.spans, array())
    return joined.withColumns(
        {
            "removed_spans": removed_spans,
            "kept_bytes": _bytes_outside_spans(text_col, lambda _: removed_spans),
        }
    ).drop(temp_col)


def deduplicated_text(text_col: str = "text") -> Column:
    """Return the text kept by `remove_duplicate_substrings` as valid UTF-8, dropping partially removed characters."""

    def expand_spans_to_chars(content: Column) -> Column:
        def align_to_char_boundary(offset: Column, step: int) -> Column:
            def is_char_boundary(pos: Column) -> Column:
                return ~substring(content, pos + 1, 1).between(
                    lit(b"\x80"), lit(b"\xbf")
                )

            return coalesce(
                get(F.filter(sequence(offset, offset + 3 * step), is_char_boundary), 0),
                offset,
            )

        return transform(
            "removed_spans",
            lambda span: struct(
                align_to_char_boundary(span.start, -1).alias("start"),
                align_to_char_boundary(span.stop, 1).alias("stop"),
            ),
        )

    return _bytes_outside_spans(text_col, expand_spans_to_chars).cast("string")


def _bytes_outside_spans(
    text_col: str, get_spans: Callable[[Column], Column]
) -> Column:
    """Return a text's bytes, excluding the sorted spans that `get_spans` computes from those bytes."""

    def remove_spans(content: Column) -> Column:
        spans = get_spans(content)
        starts = array_prepend(spans.stop, 0)
        stops = array_append(spans.start, length(content))
        gaps = zip_with(
            starts,
            stops,
            lambda start, stop: substring(content, start + 1, stop - start),
        )
        return array_join(gaps.cast("array<string>"), "").cast("binary")

    # Bind the text to a lambda variable so it is cast to binary once rather than once per span.
    return transform(array(text_or_empty(text_col).cast("binary")), remove_spans)[0]


def _find_duplicate_spans(
    sources: DataFrame,
    window: int,
    lane_bytes: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return possibly overlapping byte ranges that cover exactly the windows with an earlier occurrence."""
    distinct_excerpts, duplicate_spans = _route_excerpts(
        sources, window, max(8, 2 * window // 5), 1_024, materialize
    )
    salt_counts = distinct_excerpts.groupBy("lane").agg(
        ceil(F.sum("length") / lane_bytes).alias("pieces")
    )
    search_results = materialize(
        _search_excerpts(
            skew_lookup_join(
                distinct_excerpts,
                materialize(salt_counts.filter("pieces > 1")),
                ["lane"],
            ),
            window,
        )
    )
    confirmed_spans = duplicate_spans.union(
        search_results.filter("bytes IS NULL").select(_SPAN_COLUMNS)
    )
    unresolved = search_results.filter("bytes IS NOT NULL").select(
        *_DOCUMENT_KEY, col("start").alias("origin"), "bytes"
    )
    if unresolved.isEmpty():
        return confirmed_spans
    # With whole windows as anchors, 32 per lane, each lane has few distinct excerpts however often they occur.
    distinct_excerpts, duplicate_spans = _route_excerpts(
        unresolved, window, window, 32, materialize
    )
    return confirmed_spans.union(duplicate_spans).union(
        _search_excerpts(distinct_excerpts.withColumn("pieces", lit(1)), window).select(
            _SPAN_COLUMNS
        )
    )


def _search_excerpts(excerpts: DataFrame, window: int) -> DataFrame:
    """Return the spans of duplicate windows, plus the spans and `bytes` of unresolved windows in salted lanes."""
    excerpts = excerpts.fillna({"pieces": 1}).withColumn(
        "piece", pmod(F.hash(*_DOCUMENT_KEY, "start"), col("pieces"))
    )
    partitioned = excerpts.repartition("lane", "piece").sortWithinPartitions(
        "lane", "piece"
    )
    search_partition = with_memory_release(partial(_search_lanes, window))
    return partitioned.mapInArrow(
        search_partition, "doc long, variant int, start int, stop int, bytes binary"
    )


def _route_excerpts(
    sources: DataFrame,
    window: int,
    anchor_bytes: int,
    lane_width: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Assign excerpts to lanes and deduplicate them. Return first occurrences with bytes, and the duplicates' spans."""
    with interim_tables(sources.sparkSession) as materialize_temp:
        schema = (
            "anchor long, doc long, variant int, origin int, start int, windows int"
        )
        segments = materialize_temp(
            sources.mapInArrow(
                with_memory_release(
                    partial(_split_into_segments, window, anchor_bytes)
                ),
                schema,
            )
        )
        anchor_counts = segments.groupBy("anchor").agg(
            count("*").alias("uses"), F.min(_position_bucket(lane_width)).alias("lane")
        )
        shared_anchors = materialize_temp(anchor_counts.filter("uses > 1"))
        excerpt_ranges = materialize(
            _segments_to_excerpts(_with_lanes(segments, shared_anchors), window)
        )

    ranges_by_source = excerpt_ranges.groupBy(*_SOURCE_KEY).agg(
        collect_list(struct("lane", "start", "length")).alias("wanted")
    )
    excerpts = (
        sources.join(ranges_by_source, _SOURCE_KEY)
        .select(*_SOURCE_KEY, "bytes", inline("wanted"))
        .withColumn(
            "bytes", substring("bytes", col("start") - col("origin") + 1, col("length"))
        )
    )
    window_spec = Window.partitionBy("lane", "bytes").orderBy(*_DOCUMENT_KEY, "start")
    ranked = excerpts.drop("origin").withColumn("copy", row_number().over(window_spec))
    distinct_excerpts = materialize(ranked.filter("copy = 1").drop("copy"))
    duplicates = excerpt_ranges.join(
        distinct_excerpts, [*_DOCUMENT_KEY, "start"], "left_anti"
    )
    return distinct_excerpts, duplicates.select(
        *_DOCUMENT_KEY, "start", (col("start") + col("length")).alias("stop")
    )


def _position_bucket(lane_width: int) -> Column:
    """Return a bucket id for each `lane_width`-byte range of a document. Colliding ranges simply share a lane."""
    return shiftleft("doc", 16).bitwiseXOR(expr(f"start div {lane_width}"))


def _with_lanes(segments: DataFrame, shared_anchors: DataFrame) -> DataFrame:
    """Keep the segments with a shared anchor and add that anchor's lane. Adaptive execution splits skewed keys."""
    return segments.join(shared_anchors.select("anchor", "lane"), "anchor").drop(
        "anchor"
    )


def _segments_to_excerpts(segments: DataFrame, window: int) -> DataFrame:
    """Merge consecutive segments with the same source and lane into excerpts."""
    stop = col("start") + col("windows")
    window_spec = Window.partitionBy(*_SOURCE_KEY, "lane").orderBy("start")
    is_run_start = coalesce(col("start") > lag(stop).over(window_spec), lit(True))
    return (
        segments.withColumn("opens", when(is_run_start, col("start")))
        .withColumn("opened", F.max("opens").over(window_spec))
        .groupBy(
            *_SOURCE_KEY,
            "lane",
            "opened",
            expr(f"(start - opened) div {_EXCERPT_WINDOWS}"),
        )
        .agg(
            F.min("start").alias("start"),
            (F.max(stop) - F.min("start") + window - 1).alias("length"),
        )
        .select(*_SOURCE_KEY, "lane", "start", "length")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans, returning one row per document."""
    window_spec = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > prev_max_stop)
        .withColumn("run", count_if("opens").over(window_spec))
        .groupBy(*_DOCUMENT_KEY, "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy(*_DOCUMENT_KEY)
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _split_into_segments(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each source into segments of consecutive windows that share the same anchor position."""
    for batch in slices(batches, "bytes", 512 << 10):
        texts = Texts.of(batch["bytes"])
        num_windows = len(texts.data) - window + 1
        if num_windows <= 0:
            continue
        anchors = np.empty(num_windows, np.uint64)
        is_segment_start = np.empty(num_windows, bool)
        for offset in range(0, num_windows, _HASH_BYTES):
            chunk = slice(offset, offset + _HASH_BYTES)
            anchors[chunk], is_segment_start[chunk] = _compute_anchors(
                texts.data[offset : chunk.stop + window - 1], window, anchor_bytes
            )
        is_segment_start[1:] |= anchors[1:] != anchors[:-1]
        is_segment_start[texts.offsets[texts.offsets < num_windows]] = True

        starts = np.flatnonzero(is_segment_start)
        row_idx = np.searchsorted(texts.offsets, starts, "right") - 1
        window_counts = (
            np.minimum(
                np.append(starts[1:], num_windows),
                texts.offsets[row_idx + 1] - window + 1,
            )
            - starts
        )
        starts, row_idx, window_counts = (
            column[window_counts > 0] for column in (starts, row_idx, window_counts)
        )
        source_cols = {name: batch[name].to_numpy()[row_idx] for name in _SOURCE_KEY}
        range_cols = {
            "start": np.int32(source_cols["origin"] + starts - texts.offsets[row_idx]),
            "windows": np.int32(window_counts),
        }
        yield pa.record_batch(
            {"anchor": anchors[starts].view(np.int64), **source_cols, **range_cols}
        )


def _compute_anchors(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum substring hash, and whether its last substring has that hash."""
    hashes = _mix_hashes(uint64_windows(data)[: len(data) - 7])
    covered_bytes = 8
    while covered_bytes < anchor_bytes:
        step = min(covered_bytes, anchor_bytes - covered_bytes)
        hashes = _mix_hashes(hashes[:-step]) + hashes[step:]
        covered_bytes = covered_bytes + step
    min_hashes = hashes
    while covered_bytes < window:
        step = min(covered_bytes - anchor_bytes + 1, window - covered_bytes)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered_bytes = covered_bytes + step
    return min_hashes, min_hashes == hashes[window - anchor_bytes :]


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    product = values * GOLDEN_RATIO_64
    product ^= product >> 29
    return product


def _search_lanes(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack a partition's sorted lanes into blocks, and search each block for duplicate windows."""
    pending_batches = []
    for batch in batches:
        excerpts = pa.Table.from_batches([*pending_batches, batch])
        lane_offsets = np.append(
            find_runs(excerpts["lane"].to_numpy(), excerpts["piece"].to_numpy())[0],
            len(excerpts),
        )
        block_ranges = chunk_ranges(
            sizes_to_offsets(excerpts["length"].to_numpy())[lane_offsets], _BLOCK_BYTES
        )
        for start, stop in block_ranges:
            block = excerpts[lane_offsets[start] : lane_offsets[stop]]
            if lane_offsets[stop] < len(excerpts):
                yield _search_block(block, window)
            else:
                pending_batches = block.to_batches()
    if pending_batches:
        yield _search_block(pa.Table.from_batches(pending_batches), window)


def _search_block(excerpts: pa.Table, window: int) -> pa.RecordBatch:
    """Return the duplicate and unresolved spans of one block, in the output schema of `_search_excerpts`."""
    # Each window belongs to only one excerpt, so after this sort, block order matches corpus order.
    excerpts = excerpts.sort_by(
        [(name, "ascending") for name in (*_DOCUMENT_KEY, "start")]
    )
    texts = Texts.of(excerpts["bytes"])
    row_idx = parent_indices(texts.sizes)
    is_window_start = np.arange(len(row_idx)) + window <= texts.offsets[row_idx + 1]
    is_first = np.zeros(len(row_idx), bool)
    is_first[_first_occurrences(texts.data, is_window_start, window)] = True

    starts, window_counts = find_runs(is_window_start, is_first)
    should_emit = is_window_start[starts] & (
        ~is_first[starts] | (excerpts["pieces"].to_numpy()[row_idx[starts]] > 1)
    )
    starts, lengths = starts[should_emit], window_counts[should_emit] + window - 1
    doc, variant, origin = (
        excerpts[name].to_numpy()[row_idx[starts]] for name in (*_DOCUMENT_KEY, "start")
    )
    span_starts = origin + starts - texts.offsets[row_idx[starts]]
    content_sizes = lengths * is_first[starts]
    content = (
        Texts(
            texts.data[concat_ranges(starts, content_sizes)],
            sizes_to_offsets(content_sizes),
        )
        .to_arrow()
        .cast(pa.binary())
    )
    span_cols = {
        "doc": doc,
        "variant": variant,
        "start": np.int32(span_starts),
        "stop": np.int32(span_starts + lengths),
    }
    return pa.record_batch(
        {**span_cols, "bytes": pc.if_else(is_first[starts], content, None)}
    )


def _first_occurrences(
    data: np.ndarray, is_window_start: np.ndarray, window: int
) -> np.ndarray:
    """Return each distinct window's first offset: the minimum over its run of equal windows in the suffix array."""
    suffixes = suffix_array(data)
    suffixes = suffixes[is_window_start[suffixes]]
    packed_bytes = uint64_windows(data).copy()
    equals_prev = np.ones(len(suffixes) - 1, bool)
    for offset in (*range(0, window - 8, 8), window - 8):
        chunks = packed_bytes[offset:].take(suffixes)
        equals_prev &= chunks[1:] == chunks[:-1]
    return np.minimum.reduceat(suffixes, np.flatnonzero(np.append(True, ~equals_prev)))
