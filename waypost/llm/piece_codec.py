"""Encoding, decoding and checking batches of texts inside a task."""

import os
from collections.abc import Sequence
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from waypost.llm.arrays import lengths_to_offsets, pack_column, unpack_column
from waypost.llm.piece_model import MARKER, PieceTokenizer

_WORDS_PER_LINE = 16
_WORD_CACHE_SIZE = 200_000

# Appended to a model file, this protobuf field turns off its character map, its prefix and its squeezing of spaces.
_WITHOUT_NORMALIZER = bytes.fromhex("1a06 1200 1800 2000")


class EncodedBatch(NamedTuple):
    token_ids: pa.ListArray
    parity: pa.BooleanArray | None


class PieceCodec:
    """A model that is opened for use on `threads` threads.

    Where no piece spans two words, a text's ids are those of its words, so the ids of recent words
    are remembered. With `verify`, every normalised text and every word that is encoded is also
    compared with the `sentencepiece` library.
    """

    def __init__(self, model: PieceTokenizer, threads: int, verify: bool = False):
        # The library sizes its thread pool from the environment when a process first uses it.
        os.environ.update(TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(threads))
        self._model = model
        self._threads = threads
        self._verify = verify
        self._tokenizer = Tokenizer.from_str(model.rebuilt)
        # The library's own cache would never be hit, and its threads keep it after the tokenizer is gone.
        self._tokenizer.model._resize_cache(0)
        self._normalizer, self._tokenizer.normalizer = self._tokenizer.normalizer, None
        self._word_end = self._tokenizer.token_to_id(" ")
        self._ids_of: dict[str, bytes] = {}
        self._disputed: list[str] = []

    def encode(self, texts: Sequence[str]) -> EncodedBatch:
        """The token ids of each text and, with `verify`, whether both libraries agree on it."""
        normalized = list(map(self._normalize, texts))
        words, text_bounds = self._split(normalized)
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        if len(self._ids_of) > _WORD_CACHE_SIZE:
            self._ids_of, self._disputed = {}, []
        self._learn([word for word in distinct if word not in self._ids_of])
        ids, word_bounds = unpack_column(
            pa.array(map(self._ids_of.get, distinct), pa.binary()).take(words.indices),
            np.int32,
        )
        token_ids = pa.ListArray.from_arrays(
            pa.array(word_bounds[text_bounds], pa.int32()), ids
        )
        if not self._verify:
            return EncodedBatch(token_ids, None)

        is_disputed = pc.is_in(
            words.dictionary, pa.array(self._disputed, pa.string())
        ).take(words.indices)
        disputes = np.diff(
            lengths_to_offsets(is_disputed.to_numpy(zero_copy_only=False))[text_bounds]
        )
        alike = [
            own == self._original.normalize(text).replace(MARKER, " ")
            for own, text in zip(normalized, texts)
        ]
        return EncodedBatch(token_ids, pa.array((disputes == 0) & alike))

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        """The text that each list spells. Null lists, null ids and ids outside the vocabulary spell nothing."""
        arrays = (
            ids.values.to_numpy(zero_copy_only=False) for ids in token_ids.fill_null([])
        )
        known = [
            ids[(ids >= 0) & (ids < self._word_end)].astype(int).tolist()
            for ids in arrays
        ]
        return self._tokenizer.decode_batch(known, skip_special_tokens=False)

    def parity(self, texts: Sequence[str], token_ids: pa.ListArray) -> pa.BooleanArray:
        """Whether the `sentencepiece` library gives exactly these ids for each whole text."""
        expected = pa.array(
            self._original.encode(texts, num_threads=self._threads), token_ids.type
        )
        return pa.array(
            [found == wanted for found, wanted in zip(token_ids, expected)], pa.bool_()
        )

    @cached_property
    def _original(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model.serialized)

    @cached_property
    def _original_for_words(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(
            model_proto=self._model.serialized + _WITHOUT_NORMALIZER
        )

    def _normalize(self, text: str) -> str:
        """The text as the model sees it, but with spaces for markers."""
        if self._model.rewrites_text:
            text = self._normalizer.normalize_str(text)
        elif text and self._model.adds_prefix:
            text = " " + text
        return text.replace(MARKER, " ")

    def _split(
        self, normalized: Sequence[str]
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        """All words, each with the spaces before it, and each text's bounds among them."""
        data, bounds = unpack_column(pa.array(normalized, pa.large_string()))
        is_space = data == ord(" ")
        opens_word = is_space & ~np.roll(is_space, 1) & self._model.keeps_words_apart
        opens_word[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(opens_word)
        words = pack_column(data, np.append(starts, len(data))).view(pa.string())
        return words.dictionary_encode(), np.searchsorted(starts, bounds)

    def _learn(self, words: list[str]) -> None:
        marked = [word.replace(" ", MARKER) for word in words]
        lines = [
            " ".join(marked[at : at + _WORDS_PER_LINE]) + " "
            for at in range(0, len(words), _WORDS_PER_LINE)
        ]
        encodings = self._tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        is_end = ids == self._word_end
        ids = ids[~is_end]
        bounds = np.append(0, np.flatnonzero(is_end) - np.arange(len(words)))
        found = pack_column(ids, bounds)
        self._ids_of.update(zip(words, found.to_numpy(zero_copy_only=False)))
        if self._verify and words:
            lists = pa.array(
                self._original_for_words.encode(words, num_threads=1),
                pa.list_(pa.int32()),
            )
            expected = pack_column(lists.values.to_numpy(), lists.offsets.to_numpy())
            self._disputed += [
                words[place]
                for place in pc.indices_nonzero(
                    pc.not_equal(found, expected)
                ).to_pylist()
            ]
