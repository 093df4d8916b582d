"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Generate PartEnum signatures for each text. Similar texts are guaranteed to share several.
2. Count each signature's frequency, and drop as many of each text's most frequent signatures as that guarantee
   allows. This avoids comparisons caused by boilerplate without introducing false negatives.
3. Group candidates into hubs. A signature's hub is the first text that has it, and each text is assigned to the
   hubs of its remaining shared signatures. Near duplicates are therefore grouped about once, even though they
   share hundreds of signatures.
4. Verify each hub in bounded-size tiles using matrix products. Candidate pairs are never materialized as rows.

Shingles are compared by 64-bit hashes. Identical texts are a single node, identified by their SHA-256 digest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    struct,
    unhex,
    when,
    xxhash64,
)

from lessonlake.llm.arrays import (
    from_list_array,
    mix64,
    sizes_to_offsets,
    parent_indices,
    find_runs,
    to_list_array,
)
from lessonlake.llm.components import connected_components
from lessonlake.llm.frames import (
    id_or_max,
    interim_tables,
    shuffle_partitions,
    text_or_empty,
    unique_column_name,
)
from lessonlake.llm.memory import with_memory_release, with_group_memory_release
from lessonlake.llm.partenum import PartEnum
from lessonlake.llm.texts import SHINGLE_WORDS, Texts, shingle_sets, slices
from lessonlake.sources.scratch import stage

MaterializeFn = Callable[[DataFrame], DataFrame]

_SHARD_SIGNATURES = 1 << 20
_SAMPLED_SIGNATURES = 1 << 20
_HOT_SAMPLE_THRESHOLD = 8
_MAX_HOT_SIGNATURES = _SAMPLED_SIGNATURES // _HOT_SAMPLE_THRESHOLD
_SHINGLES_PER_TEXT = 512
_COMMON_TEXTS = 16
_MATRIX_CELLS = 4 << 20
_FILTER_SLOTS = 1 << 22


@dataclass(frozen=True)
class JaccardJoin:
    """Match texts whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.

    Texts are tokenized on ASCII whitespace, and only A to Z are lower-cased. A text with fewer than
    `shingle_words` words forms a single shingle. Null texts and texts without words have no shingles and match
    nothing, including each other. Rows are compared by text only, so repeated rows are ordinary duplicates.
    `tile_texts` limits the work per task and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    tile_texts: int = 512
    key: str = "doc_id"
    text: str = "text"

    def __post_init__(self) -> None:
        if not 0 < self._threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return the key, `n_shingles` and `component_id` for each input row.

        `component_id` is the smallest key in the row's connected component, and is null only if all its keys are null.
        """
        return self._components(docs).select(
            col("doc").alias(self.key), "n_shingles", "component_id"
        )

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep one row with the smallest key from each component, preserving all columns."""
        components = self._components(docs)
        # Texts without shingles are not duplicates of each other, so each of their keys forms its own group.
        component_window = Window.partitionBy("root", "component_id").orderBy(
            asc_nulls_last("doc"), "node"
        )
        canonical = components.withColumn(
            "place", row_number().over(component_window)
        ).filter("place = 1")

        key_col = unique_column_name(docs, "row")
        rank_col = unique_column_name(docs, "place")
        join_key = struct(id_or_max(self.key).alias("doc"), self._node.alias("node"))
        return (
            docs.withColumn(key_col, join_key)
            .withColumn(
                rank_col,
                row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
            )
            .filter(col(rank_col) == 1)
            .join(
                canonical.select(
                    struct(id_or_max("doc").alias("doc"), "node").alias(key_col)
                ),
                key_col,
                "left_semi",
            )
            .drop(key_col, rank_col)
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct texts, and a mapping from each row's key to its `text_id`.

        A text's id is its smallest key. Pairs are `(first_id, second_id, similarity)` rows, and their number
        grows quadratically with the size of a near-duplicate cluster.
        """
        with interim_tables(docs.sparkSession) as materialize:
            metadata = materialize(self._catalogue(docs))
            text_ids = materialize(
                metadata.groupBy("node").agg(F.min("doc").alias("text_id"))
            )
            members, texts = self._hubs(docs, metadata, materialize)
            edges = self._verify(
                self._across_blocks(
                    members.withColumn("settled", lit(False)), materialize
                ),
                texts,
                True,
            )
            parent_ids = text_ids.select(
                text_ids.node.alias("parent"), text_ids.text_id.alias("other_id")
            )
            ids = ("text_id", "other_id")
            pairs = edges.distinct().join(text_ids, "node").join(parent_ids, "parent")
            return (
                stage(
                    pairs.select(
                        least(*ids).alias("first_id"),
                        greatest(*ids).alias("second_id"),
                        "similarity",
                    )
                ),
                stage(
                    metadata.join(text_ids, "node").select(
                        metadata.doc.alias(self.key), "text_id"
                    )
                ),
            )

    @property
    def _threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    @property
    def _node(self) -> Column:
        return unhex(sha2(text_or_empty(self.text), 256))

    @property
    def _label(self) -> Column:
        """A 64-bit text hash with a zero low bit. Collisions only add the texts to each other's hubs."""
        return shiftleft(xxhash64(text_or_empty(self.text)), 1)

    def _components(self, docs: DataFrame) -> DataFrame:
        with interim_tables(docs.sparkSession) as materialize:
            metadata = materialize(self._catalogue(docs))
            members, texts = self._hubs(docs, metadata, materialize)
            components = connected_components(
                self._verify(self._within_blocks(members), texts), materialize
            )
            multi_block = members.filter("blocks > 1")
            if not multi_block.isEmpty():
                # Members already in their hub's largest component need not be compared with each other.
                new_edges = self._verify(
                    self._across_blocks(
                        materialize(
                            _flag_largest_component(
                                multi_block, components, materialize
                            )
                        ),
                        materialize,
                    ),
                    texts,
                )
                components = connected_components(
                    new_edges.drop("similarity").union(components), materialize
                )

            with_roots = materialize(
                metadata.join(components, "node", "left").withColumn(
                    "root", coalesce("parent", "node")
                )
            )
            with_min_ids = with_roots.join(
                materialize(
                    with_roots.groupBy("root").agg(F.min("doc").alias("smallest"))
                ),
                "root",
            )
            component_id = when(col("n_shingles") > 0, col("smallest")).otherwise(
                col("doc")
            )
            return stage(
                with_min_ids.select(
                    "doc",
                    "node",
                    "root",
                    "n_shingles",
                    component_id.alias("component_id"),
                )
            )

    def _catalogue(self, docs: DataFrame) -> DataFrame:
        """Return each row's key, node, label, shingle count and droppable signature counts (even and odd band)."""
        id_cols = [
            col(self.key).cast("long").alias("doc"),
            self._node.alias("node"),
            self._label.alias("label"),
        ]
        schema = "doc long, node binary, label long, n_shingles long, spare array<long>"
        stats_fn = partial(
            _compute_band_stats, PartEnum(self._threshold), self.shingle_words
        )
        return docs.select(*id_cols, col(self.text).alias("text")).mapInArrow(
            with_memory_release(stats_fn), schema
        )

    def _hubs(
        self, docs: DataFrame, metadata: DataFrame, materialize: MaterializeFn
    ) -> tuple[DataFrame, DataFrame]:
        """Return the members of all hubs with more than one member, and those members' texts."""
        min_id = F.min(id_or_max("doc")).alias("doc")
        row_count = count("*").alias("copies")
        nodes = materialize(
            metadata.groupBy("node", "label", "n_shingles", "spare").agg(
                min_id, row_count
            )
        )
        drop_limits = nodes.select("*", posexplode("spare").alias("odd", "may_drop"))
        frequency_window = Window.partitionBy("signer").orderBy(desc("holders"), "hub")
        members = materialize(
            self._shared_signatures(docs, nodes)
            .withColumn("so_far", F.sum("signatures").over(frequency_window))
            .join(
                drop_limits.withColumn("signer", drop_limits.label + drop_limits.odd),
                "signer",
            )
            .filter("so_far > may_drop")
            .select("hub", "node", "doc", "n_shingles")
            .distinct()
        )
        hubs = members.groupBy("hub").agg(
            count("*").alias("texts"), self._blocks().alias("blocks")
        )
        members = materialize(
            members.join(materialize(hubs.filter("texts > 1")), "hub")
        )
        texts = docs.select(
            id_or_max(self.key).alias("doc"),
            self._node.alias("node"),
            col(self.text).alias("text"),
        )
        # Broadcast a bounded-size hash filter to avoid shuffling non-member texts. Millions of members
        # saturate the filter, which does not affect correctness.
        slot = pmod(F.hash("doc"), _FILTER_SLOTS)
        member_slots = broadcast(members.select(slot.alias("slot")).distinct())
        texts = texts.join(member_slots, slot == col("slot"), "left_semi")
        return members, materialize(
            texts.join(members, ["doc", "node"], "left_semi").drop("doc").distinct()
        )

    def _shared_signatures(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Count each signer's shared signatures, grouped by frequency (`holders`) and hub.

        Signatures are shuffled as arrays, one per text slice and shard. They can only match within a size band,
        so each band has its own shard range and a signer appears only in that range. Hot signatures, detected by
        sampling, are salted across the range. Their frequency and hub come from the sample, which is safe because
        any globally consistent ordering is valid.
        """
        spark = docs.sparkSession
        scheme = PartEnum(self._threshold)
        signature_fn = partial(_compute_signatures, scheme, self.shingle_words)
        size_histogram = (
            nodes.groupBy("n_shingles").agg(count("*"), F.sum("copies")).toArrow()
        )
        sizes, distinct_counts, row_counts = (
            column.to_numpy() for column in size_histogram.columns
        )
        total_shingles = int(sizes @ distinct_counts)
        texts = docs.select(self._label.alias("label"), col(self.text).alias("text"))
        sample = texts.filter(
            pmod(F.hash("label"), total_shingles // _SAMPLED_SIGNATURES + 1) == 0
        ).distinct()
        hot = (
            sample.mapInArrow(
                with_memory_release(signature_fn),
                "signature long, signer long, band short",
            )
            .groupBy(shiftright("signature", 32).cast("int").alias("short"))
            .agg(count("*").alias("holders"), F.min("signer").alias("first"))
            .filter(col("holders") >= _HOT_SAMPLE_THRESHOLD)
            .orderBy(desc("holders"), "short")
            .limit(_MAX_HOT_SIGNATURES)
        )
        hot = spark.sparkContext.broadcast(hot.toArrow())
        # Duplicates in different slices each emit their signatures, so include them when sizing a band.
        band_loads = scheme.signatures_per_band(sizes, row_counts)
        n_partitions = shuffle_partitions(spark)
        n_shards = max(int(sizes @ row_counts) // _SHARD_SIGNATURES, n_partitions)
        bounds = n_shards * sizes_to_offsets(band_loads) / max(band_loads.sum(), 1)
        schema = "shard int, shorts array<int>, signers array<long>"
        sharded = texts.mapInArrow(
            with_memory_release(
                lambda batches: map(
                    partial(_shard_signatures, hot, bounds), signature_fn(batches)
                )
            ),
            schema,
        )
        # Both shuffles compress well, so coalescing partitions by size would put too many rows in a task.
        by_shard = sharded.repartition(n_partitions, "shard").groupBy("shard")
        shared_counts = by_shard.applyInArrow(
            with_group_memory_release(partial(_count_shared_signatures, hot)),
            "signer long, holders long, hub long, signatures long",
        )
        return shared_counts.repartition(n_partitions, "signer")

    def _blocks(self) -> Column:
        """Compute how many blocks to split a group into, limiting both texts and shingles per block."""
        load = F.sum(greatest(col("n_shingles") / _SHINGLES_PER_TEXT, lit(1.0)))
        return least(ceil(load / self.tile_texts), ceil(count("*") / 2)).cast("int")

    def _within_blocks(self, members: DataFrame) -> DataFrame:
        """Build one tile per block, replicating a few members to all of a hub's tiles to connect dense clusters."""
        n_replicated = least(lit(_COMMON_TEXTS), col("texts") / col("blocks") / 2)
        is_replicated = pmod(xxhash64("node"), col("texts")) < n_replicated
        own_block = array(pmod(F.hash("node"), col("blocks")))
        block = explode(
            when(is_replicated, sequence(lit(0), col("blocks") - 1)).otherwise(
                own_block
            )
        )
        return members.select("hub", "node", block.alias("block")).withColumn(
            "partner", col("block")
        )

    def _across_blocks(
        self, members: DataFrame, materialize: MaterializeFn
    ) -> DataFrame:
        """Build tiles that pair each block of members not flagged `settled` with every block in the same hub."""
        block_counts = members.groupBy("hub", "settled").agg(
            self._blocks().alias("blocks")
        )
        is_settled = col("settled")
        node_hash = F.hash("node")
        n_unsettled = col("unsettled")
        n_blocks = col("every")
        count_aggs = F.sum(when(~is_settled, col("blocks"))).alias("unsettled"), F.sum(
            "blocks"
        ).alias("every")
        own_block = when(
            is_settled, n_unsettled + pmod(node_hash, n_blocks - n_unsettled)
        ).otherwise(pmod(node_hash, n_unsettled))
        partner_blocks = sequence(
            lit(0), when(is_settled, n_unsettled).otherwise(n_blocks) - 1
        )
        return (
            members.join(
                materialize(
                    block_counts.groupBy("hub").agg(*count_aggs).filter(n_unsettled > 0)
                ),
                "hub",
            )
            .select(
                "hub",
                "node",
                own_block.alias("own"),
                explode(partner_blocks).alias("other"),
            )
            .select(
                "hub",
                "node",
                least("own", "other").alias("block"),
                greatest("own", "other").alias("partner"),
            )
        )

    def _verify(
        self, tiles: DataFrame, texts: DataFrame, all_pairs: bool = False
    ) -> DataFrame:
        """Verify the candidates in each tile and return `(node, parent, similarity)` edges.

        Emits every matching pair if `all_pairs` is set, otherwise one edge from each non-root text to the root
        of its component within the tile.
        """
        threshold = self._threshold
        shingle_words = self.shingle_words

        def verify_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("node")
            elements, sizes = shingle_sets(Texts.of(tile["text"]), shingle_words)
            intersection = _intersection_sizes(elements, sizes)
            union = sizes[:, None] + sizes - intersection
            adjacency = (
                intersection * threshold.denominator >= union * threshold.numerator
            )
            src, dst = (
                np.nonzero(np.tril(adjacency, -1))
                if all_pairs
                else _find_component_roots(adjacency)
            )
            similarity = intersection[src, dst] / union[src, dst]
            nodes = tile["node"]
            return pa.table(
                {
                    "node": nodes.take(src),
                    "parent": nodes.take(dst),
                    "similarity": similarity,
                }
            )

        grouped = tiles.join(texts, "node").groupBy("hub", "block", "partner")
        return grouped.applyInArrow(
            with_group_memory_release(verify_tile),
            "node binary, parent binary, similarity double",
        )


def _flag_largest_component(
    members: DataFrame, components: DataFrame, materialize: MaterializeFn
) -> DataFrame:
    """Flag the members of each hub's largest component as `settled`."""
    with_roots = members.join(components, "node", "left").withColumn(
        "root", coalesce("parent", "node")
    )
    sizes = with_roots.groupBy("hub", "root").count()
    largest = sizes.groupBy("hub").agg(
        F.max(struct("count", "root")).root.alias("bulk")
    )
    return with_roots.join(materialize(largest), "hub").withColumn(
        "settled", col("root") == col("bulk")
    )


def _compute_band_stats(
    scheme: PartEnum, shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        _, sizes = shingle_sets(Texts.of(batch["text"]), shingle_words)
        signers = scheme.signers(sizes)
        drop_limits = np.zeros(2 * len(batch), np.int64)
        drop_limits[2 * signers.owner + signers.band % 2] = signers.spare
        with_sizes = batch.drop_columns("text").append_column(
            "n_shingles", pa.array(sizes)
        )
        yield with_sizes.append_column(
            "spare", to_list_array(drop_limits, 2 * np.arange(len(batch) + 1))
        )


def _compute_signatures(
    scheme: PartEnum, shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the signatures of each distinct text in a slice. `signer` is the text's label plus its band's parity."""
    for batch in slices(batches, "text"):
        labels, first_indices = np.unique(batch["label"].to_numpy(), return_index=True)
        elements, sizes = shingle_sets(
            Texts.of(batch["text"].take(first_indices)), shingle_words
        )
        signers = scheme.signers(sizes)
        signatures, counts = scheme.signatures(elements, sizes, signers)
        signer = np.repeat(labels[signers.owner] + signers.band % 2, counts)
        band = np.repeat(signers.band.astype(np.int16), counts)
        yield pa.record_batch(
            {"signature": signatures.view(np.int64), "signer": signer, "band": band}
        )


def _shard_signatures(
    hot: Broadcast, bounds: np.ndarray, signed: pa.RecordBatch
) -> pa.RecordBatch:
    """Hash-partition signatures into one row per shard, salting the hot ones.

    Band `i` uses the shards from `bounds[i]` to `bounds[i + 1]`, so small bands share a shard. The full signature
    determines the shard within that range, so its 32-bit prefix is enough to identify it within the shard.
    """
    signatures, signers, bands = (
        signed[name].to_numpy() for name in ("signature", "signer", "band")
    )
    prefixes = (signatures >> 32).astype(np.int32)
    is_hot = pc.is_in(prefixes, hot.value["short"]).to_numpy(zero_copy_only=False)
    hash_fraction = (mix64(signatures + signers * is_hot) >> 32) / 2**32
    shard = (bounds[bands] + hash_fraction * np.diff(bounds)[bands]).astype(
        np.min_scalar_type(int(bounds[-1]))
    )
    order = np.argsort(shard, kind="stable")
    starts, sizes = find_runs(shard[order])
    list_cols = {"shorts": prefixes[order], "signers": signers[order]}
    list_cols = {
        name: to_list_array(values, sizes_to_offsets(sizes))
        for name, values in list_cols.items()
    }
    return pa.record_batch(
        {"shard": shard[order[starts]].astype(np.int32), **list_cols}
    )


def _count_shared_signatures(hot: Broadcast, shard: pa.Table) -> pa.Table:
    """Drop signatures unique to one signer, and count the rest by signer, frequency and hub."""
    (prefixes, _), (signers, _) = from_list_array(shard["shorts"]), from_list_array(
        shard["signers"]
    )
    hot_indices = pc.index_in(prefixes, hot.value["short"]).fill_null(-1).to_numpy()
    order = (
        np.sort(prefixes.astype(np.int64) << 32 | np.arange(len(prefixes))) & 0xFFFFFFFF
    )
    _, sizes = find_runs(prefixes[order])
    order = order[np.repeat(sizes > 1, sizes) | (hot_indices[order] >= 0)]
    order = order[np.lexsort((signers[order], prefixes[order]))]
    order = order[find_runs(prefixes[order], signers[order])[0]]

    signers = signers[order]
    hot_indices = hot_indices[order]
    starts, sizes = find_runs(prefixes[order])
    frequencies = np.repeat(sizes, sizes)
    min_signers = np.repeat(signers[starts], sizes)
    is_hot = hot_indices >= 0
    frequencies[is_hot] = hot.value["holders"].to_numpy()[hot_indices[is_hot]] << 32
    min_signers[is_hot] = hot.value["first"].to_numpy()[hot_indices[is_hot]]
    shared = pa.table(
        {"signer": signers, "holders": frequencies, "hub": min_signers >> 1}
    ).filter(frequencies > 1)
    counts = shared.group_by(shared.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return counts.rename_columns({"count_all": "signatures"})


def _intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix of elements that occur in multiple sets."""
    order = np.argsort(elements)
    _, frequencies = find_runs(elements[order])
    rows = parent_indices(sizes)[order[np.repeat(frequencies > 1, frequencies)]]
    frequencies = frequencies[frequencies > 1]
    columns = parent_indices(frequencies)
    offsets = sizes_to_offsets(frequencies)
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    chunk_width = _MATRIX_CELLS // len(sizes)
    for start in range(0, len(frequencies), chunk_width):
        stop = min(start + chunk_width, len(frequencies))
        cells = slice(offsets[start], offsets[stop])
        incidence = np.zeros((len(sizes), stop - start), np.float32)
        incidence[rows[cells], columns[cells] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _find_component_roots(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes and their roots (the smallest index in each component), using breadth-first search."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    non_roots = np.flatnonzero(roots != np.arange(len(adjacency)))
    return non_roots, roots[non_roots]
