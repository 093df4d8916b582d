"""N-best segmentation of texts into the pieces of a SentencePiece vocabulary.

A forward Viterbi pass computes the best score up to every node of the piece lattice. A backward A* search then
uses these scores as an exact heuristic, so complete paths are dequeued in score order (Nagata, 1994).

Pieces never cross word boundaries. A text's lattice is therefore the concatenation of its word lattices, each
distinct word is solved once, and the N best paths can deviate from the best one only in the N - 1 words where
deviating costs least. The search runs over those words only, regardless of text length.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pyarrow as pa
import sentencepiece

from lessonlake.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    reduce_lists,
    find_runs,
)
from lessonlake.llm.bits import BitVector
from lessonlake.llm.texts import Texts

# Scores are fixed-point integers in units of 1 / SCORE_SCALE, so that sums and tie comparisons are exact.
SCORE_SCALE = 1 << 16

_SPACE_MARK = "▁"
_SEPARATOR = 0xFF
_UNREACHED = np.int64(1 << 60)

EdgesInto = Callable[[int], list[list[int]]]


@dataclass(frozen=True)
class Vocabulary:
    """The pieces as bytes, their scores, the byte-fallback piece ids, and a trie of the regular pieces.

    Trie nodes are numbered in breadth-first order. Bit `256 * node + byte` of `branches` is set if that child
    exists, and its rank is the child's id minus one. `piece_at[node]` is the piece ending at that node, or -1.
    """

    pieces: Texts
    scores: np.ndarray
    byte_pieces: np.ndarray
    branches: BitVector
    piece_at: np.ndarray

    @classmethod
    def parse(cls, model: bytes) -> Vocabulary:
        """Parse a serialized model, which must use byte fallback and a dummy prefix, with no other normalization.

        A unigram model's scores are log probabilities. A BPE model only ranks its pieces, so their log
        probabilities are derived from their ids using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces, byte_to_id, piece_to_id = [], {}, {}
        for piece_id in range(processor.get_piece_size()):
            name, piece = processor.id_to_piece(piece_id), b""
            if processor.is_byte(piece_id):
                byte_to_id[piece := bytes([int(name[1:-1], 16)])] = piece_id
            elif not (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            ):
                piece_to_id[piece := name.replace(_SPACE_MARK, " ").encode()] = piece_id
            pieces.append(piece)
        probe = "A  ﬁ\n"
        if len(byte_to_id) < 256 or processor.normalize(probe) != f" {probe}".replace(
            " ", _SPACE_MARK
        ):
            raise ValueError(
                "The model must have byte fallback and a dummy prefix, and must not normalise text"
            )
        if any(b" " in piece.lstrip(b" ") for piece in piece_to_id):
            raise ValueError(
                "The model's pieces must not reach from one word into the next"
            )

        scores = np.array(
            [processor.get_score(piece_id) for piece_id in range(len(pieces))]
        )
        if (scores == scores.round()).all():
            ranks = 1.0 + np.arange(len(scores))
            scores = -np.log(ranks * (1 / ranks).sum())

        prefixes = {
            piece[:size] for piece in piece_to_id for size in range(len(piece) + 1)
        }
        nodes = {
            prefix: node_id
            for node_id, prefix in enumerate(
                sorted(prefixes, key=lambda p: (len(p), p))
            )
        }
        branches = np.zeros(256 * len(nodes), bool)
        branches[
            [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in nodes if prefix]
        ] = True
        return cls(
            Texts.of(pa.array(pieces)),
            np.round(scores * SCORE_SCALE).astype(np.int64),
            np.array([byte_to_id[bytes([byte])] for byte in range(256)], np.int32),
            BitVector(np.packbits(branches, bitorder="little")),
            np.array([piece_to_id.get(prefix, -1) for prefix in nodes], np.int32),
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> Texts:
        """Decode lists of piece ids to bytes, stripping the dummy prefix space added during encoding."""
        decoded = Texts.of(self.pieces.to_arrow().take(ids))
        bounds = decoded.offsets[offsets]
        has_prefix = bounds[1:] > bounds[:-1]
        has_prefix[has_prefix] = decoded.data[bounds[:-1][has_prefix]] == 0x20
        return Texts(
            np.delete(decoded.data, bounds[:-1][has_prefix]),
            bounds - sizes_to_offsets(has_prefix),
        )


class Lattice:
    """The piece lattices for a batch of words, scored by a forward Viterbi pass.

    Word `w` spans nodes `first[w]` to `last[w]`, one per byte boundary. An edge's `loss` is the best score at its
    end node minus the best score via that edge. `ids` holds each word's best pieces, delimited by `id_offsets`.
    """

    def __init__(self, vocabulary: Vocabulary, words: Texts) -> None:
        bounds = words.offsets + np.arange(len(words) + 1)
        self.first = bounds[:-1]
        self.last = bounds[1:] - 1
        data = np.insert(words.data, words.offsets[1:], _SEPARATOR)
        start, end, piece = _build_edges(vocabulary, data)

        depth = concat_ranges(0, np.diff(bounds))
        depth = depth.astype(np.min_scalar_type(depth.max(initial=0)))[start]
        order = np.argsort(depth, kind="stable")
        self.start, self.end, self.piece = start, end, piece = (
            start[order],
            end[order],
            piece[order],
        )
        best_scores = np.full(len(data), -_UNREACHED)
        path_scores = vocabulary.scores[piece]
        best_scores[self.first] = 0
        for offset, size in zip(
            *(array.tolist() for array in find_runs(depth[order])), strict=True
        ):
            path_scores[offset : offset + size] += best_scores[
                start[offset : offset + size]
            ]
            np.maximum.at(
                best_scores,
                end[offset : offset + size],
                path_scores[offset : offset + size],
            )
        self.scores = best_scores[self.last]
        self.loss = best_scores[end] - path_scores

        # Break ties between a node's incoming edges by choosing the one that starts first.
        optimal_edges = np.flatnonzero(self.loss == 0)
        self.back = np.full(len(data), len(start))
        np.minimum.at(self.back, end[optimal_edges], optimal_edges)
        alt_losses = np.append(self.loss, 0)
        min_alt_loss = np.full(len(data), _UNREACHED)
        alt_losses[self.back] = _UNREACHED
        np.minimum.at(min_alt_loss, end, alt_losses[:-1])

        on_path = np.zeros(len(data), bool)
        nodes = self.last
        while len(nodes := nodes[self.back[nodes] < len(start)]):
            on_path[nodes] = True
            nodes = start[self.back[nodes]]
        path = np.flatnonzero(on_path)
        self.ids = piece[self.back[path]]
        self.id_offsets = np.searchsorted(path, bounds)
        self.second_best_loss = reduce_lists(
            np.minimum, min_alt_loss[path], self.id_offsets, _UNREACHED
        )

    def edges_into(self, word_idx: np.ndarray) -> EdgesInto:
        """Build a lookup of incoming `(loss, start, piece)` edges for the given words' nodes, best edge first."""
        node_mask = np.zeros(len(self.back), bool)
        node_mask[
            concat_ranges(self.first[word_idx] + 1, (self.last - self.first)[word_idx])
        ] = True
        edges = np.flatnonzero(node_mask[self.end])
        edges = edges[np.lexsort((self.loss[edges], self.end[edges]))]
        bounds = sizes_to_offsets(np.bincount(self.end[edges]))
        edge_table = np.column_stack(
            [self.loss[edges], self.start[edges], self.piece[edges]]
        )
        return lambda node: edge_table[bounds[node] : bounds[node + 1]].tolist()


def _build_edges(vocabulary: Vocabulary, data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return `(start, end, piece)` arrays for all matching pieces, with byte fallback for out-of-vocabulary characters."""
    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    char_widths = np.diff(char_starts, append=len(data))
    shortest_match = np.zeros(len(data), np.uint8)
    edges = []
    start = char_starts
    node = np.zeros(len(char_starts), np.int64)
    size = 0
    while len(start):
        branch = node << 8 | data[size:][start]
        active = np.flatnonzero(vocabulary.branches.get(branch))
        start = start[active]
        node = vocabulary.branches.rank(branch[active]) + 1
        size = size + 1
        piece = vocabulary.piece_at[node]
        matches = np.flatnonzero(piece >= 0)
        edges.append((start[matches], start[matches] + size, piece[matches]))
    for size, (starts, _, _) in reversed(list(enumerate(edges[:4], 1))):
        shortest_match[starts] = size
    needs_fallback = (shortest_match[char_starts] != char_widths) & (
        data[char_starts] != _SEPARATOR
    )
    fallback_idx = concat_ranges(
        char_starts[needs_fallback], char_widths[needs_fallback]
    )
    edges.append(
        (fallback_idx, fallback_idx + 1, vocabulary.byte_pieces[data[fallback_idx]])
    )
    return tuple(np.concatenate(column) for column in zip(*edges, strict=True))


def _paths(
    edges_into: EdgesInto, first_nodes: list[int], last_nodes: list[int]
) -> Iterator[tuple[int, list[list[int]]]]:
    """Run backward A* over a sequence of words, yielding each path's loss and per-word pieces, best path first.

    A hypothesis is a partial path from a node to the end. Its priority (the node's best forward score plus the
    hypothesis score) equals the best total score minus its edge losses. Ties are broken in LIFO order, so each
    path is completed before the next is started.
    """
    tie_breaker = count(0, -1)
    queue = [(0, next(tie_breaker), len(last_nodes) - 1, last_nodes[-1], None)]
    while queue:
        loss, _, word, node, tail = heapq.heappop(queue)
        if node == first_nodes[word] and word:
            word -= 1
            node = last_nodes[word]
        if node != first_nodes[word]:
            for edge_loss, start, piece in reversed(edges_into(node)):
                heapq.heappush(
                    queue,
                    (
                        loss + edge_loss,
                        next(tie_breaker),
                        word,
                        start,
                        (word, piece, tail),
                    ),
                )
            continue
        pieces = [[] for _ in last_nodes]
        while tail:
            word, piece, tail = tail
            pieces[word].append(piece)
        yield loss, pieces


@dataclass(frozen=True)
class Segmentations:
    """Each text's best segmentation and its score, with the next-best segmentations stored as edits to it."""

    ids: np.ndarray
    offsets: np.ndarray
    scores: np.ndarray
    alternatives: list[list[dict]]


def segment(vocabulary: Vocabulary, texts: Texts, n_best: int) -> Segmentations:
    """Return up to `n_best` top-scoring segmentations for each text. Requires at least one text."""
    words, word_offsets = _words(texts)
    words, codes = words.distinct()
    lattice = Lattice(vocabulary, words)
    sizes = np.diff(lattice.id_offsets)[codes]
    ids = lattice.ids[concat_ranges(lattice.id_offsets[codes], sizes)]
    id_offsets = sizes_to_offsets(sizes)
    scores = reduce_lists(np.add, lattice.scores[codes], word_offsets, 0)

    losses = lattice.second_best_loss[codes]
    spans = zip(word_offsets, word_offsets[1:], strict=False)
    candidate_words = [
        start + _smallest_k_indices(losses[start:stop], n_best - 1)
        for start, stop in spans
    ]
    edges_into = lattice.edges_into(np.unique(codes[np.concatenate(candidate_words)]))
    alternatives = [[] for _ in candidate_words]
    for text_idx, word_idx in enumerate(candidate_words):
        if len(word_idx):
            paths = _paths(
                edges_into,
                lattice.first[codes[word_idx]].tolist(),
                lattice.last[codes[word_idx]].tolist(),
            )
            starts, (_, best_pieces) = (
                id_offsets[word_idx] - id_offsets[word_offsets[text_idx]]
            ).tolist(), next(paths)
            for loss, pieces in islice(paths, n_best - 1):
                changes = zip(starts, best_pieces, pieces, strict=True)
                edits = [
                    {"start": start, "length": len(old), "ids": new}
                    for start, old, new in changes
                    if old != new
                ]
                alternatives[text_idx].append(
                    {
                        "score": (int(scores[text_idx]) - loss) / SCORE_SCALE,
                        "edits": edits,
                    }
                )
    return Segmentations(
        ids, id_offsets[word_offsets], scores / SCORE_SCALE, alternatives
    )


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` smallest values in index order, breaking ties by lowest index."""
    if not 0 < k < len(values):
        return np.arange(min(k, len(values)))
    candidates = np.flatnonzero(values <= np.partition(values, k - 1)[k - 1])
    return np.sort(candidates[np.argsort(values[candidates], kind="stable")[:k]])


def _words(texts: Texts) -> tuple[Texts, np.ndarray]:
    """Prepend a space to each non-empty text, then split into words before each run of spaces."""
    non_empty = texts.sizes > 0
    data = np.insert(texts.data, texts.offsets[:-1][non_empty], 0x20)
    bounds = texts.offsets + sizes_to_offsets(non_empty)
    split_points = np.zeros(len(data) + 1, bool)
    split_points[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
    split_points[bounds] = True
    split_points = np.flatnonzero(split_points)
    return Texts(data, split_points), np.searchsorted(split_points, bounds)
