"""Byte-level BPE with the tokenizers library, which is asked for each different word only once."""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lessonlake.llm.arrays import from_list_array, sizes_to_offsets, to_list_array
from lessonlake.llm.texts import Texts, is_blank

MEMO_BYTES = 64 << 20

_CHUNK_BYTES = 4 << 20
_WORDS_PER_CALL = 256
_WORDS_PER_BATCH = 32_768


class WordCachingEncoder:
    """Gives the ids of `Tokenizer.encode(text, add_special_tokens=False)`, many times faster.

    A byte-level tokenizer never merges across the start of white space, so texts are cut there and the ids of
    the parts are remembered, in at most `MEMO_BYTES`. A tokenizer of any other kind is given whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_at_blanks = _splits_at_blanks(json.loads(definition))
        widths = {
            number: len(token) for token, number in self._tokenizer.get_vocab().items()
        }
        for number, token in self._tokenizer.get_added_tokens_decoder().items():
            widths[number] = len(token.content.encode())
        self._widths = np.zeros(max(widths) + 1, np.int64)
        self._widths[list(widths)] = list(widths.values())
        self._id_type = np.min_scalar_type(max(widths))
        self._words = pa.array([], pa.large_binary())
        self._ids = to_list_array(np.zeros(0, self._id_type), np.zeros(1, np.int64))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and each text's offset among them."""
        if not self._splits_at_blanks:
            ids = [
                self._ids_of([text], False)
                for text in texts.to_arrow().cast(pa.large_string()).to_pylist()
            ]
            return np.concatenate([np.zeros(0, self._id_type), *ids]), sizes_to_offsets(
                [len(each) for each in ids]
            )
        return from_list_array(
            pa.chunked_array(
                map(self._encode_part, texts.parts(_CHUNK_BYTES)), self._ids.type
            )
        )

    def _encode_part(self, texts: Texts) -> pa.ListArray:
        cuts = _find_token_boundaries(texts)
        words, codes = Texts(texts.data, cuts).distinct()
        ids, offsets = from_list_array(self._look_up(words).take(codes))
        # The memo was copied to grow it, and Arrow would keep the old copy's memory for later.
        pa.default_memory_pool().release_unused()
        return to_list_array(ids, offsets[np.searchsorted(cuts, texts.offsets)])

    def _look_up(self, words: Texts) -> pa.ListArray:
        """The ids of different words. When the memo is full, its older half stays, which has the common words."""
        met_as = pc.index_in(self._words, words.to_arrow()).fill_null(-1).to_numpy()
        place = np.full(len(words), -1)
        place[met_as[met_as >= 0]] = np.flatnonzero(met_as >= 0)
        new = words.to_arrow().filter(place < 0)
        place[place < 0] = len(self._words) + np.arange(len(new))
        batches = [
            self._encode_words(new[at : at + _WORDS_PER_BATCH])
            for at in range(0, len(new), _WORDS_PER_BATCH)
        ]
        self._words, self._ids = pa.concat_arrays([self._words, new]), pa.concat_arrays(
            [self._ids, *batches]
        )
        found = self._ids.take(place)
        while self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        return found

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode many words per call, and tell their ids apart by the bytes that they cover."""
        spelt = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        ids = self._ids_of(
            [
                spelt[at : at + _WORDS_PER_CALL]
                for at in range(0, len(spelt), _WORDS_PER_CALL)
            ],
            True,
        )
        return to_list_array(
            ids,
            np.searchsorted(
                sizes_to_offsets(self._widths[ids]), Texts.of(words).offsets
            ),
        )

    def _ids_of(self, inputs: list, is_pretokenized: bool) -> np.ndarray:
        # A task has one core, and each thread of the library's own pool would keep memory of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        found = self._tokenizer.encode_batch_fast(
            inputs, is_pretokenized=is_pretokenized, add_special_tokens=False
        )
        return np.fromiter(
            chain.from_iterable(each.ids for each in found), self._id_type
        )


def _splits_at_blanks(definition: dict) -> bool:
    """Whether the tokenizer is plain byte-level BPE, with added tokens that no cut can touch."""
    splitter = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        not definition["normalizer"]
        and {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        <= splitter.items()
        and "merges" in model
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \t\n\v\f\r.,")
            for token in definition["added_tokens"]
        )
    )


def _find_token_boundaries(texts: Texts) -> np.ndarray:
    """Where a token must end: between texts, where white space begins, and between a letter and `.` or `,`."""
    data = texts.data
    cuts = np.zeros(len(data) + 1, bool)
    after_letter = (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
    stop_or_comma = (data[1:] == ord(".")) | (data[1:] == ord(","))
    cuts[1:-1] = is_blank(data[1:]) & (data[:-1] > 0x20) | after_letter & stop_or_comma
    # White space beyond ASCII starts with one of these bytes, and would be one run with what follows it.
    cuts[2:] &= data[:-1] != 0xC2
    cuts[3:] &= data[:-2] - np.uint8(0xE1) > 2
    cuts[texts.offsets] = True
    return np.flatnonzero(cuts)
