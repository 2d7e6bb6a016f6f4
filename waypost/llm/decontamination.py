"""Detect and remove benchmark contamination in training documents.

A word-level FM-index is built for each shard of a few megabytes of documents and searched for all
benchmark phrases at once. The documents are never shuffled. The benchmark is split into blocks by
size and broadcast, and each block requires one pass over the documents.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.llm.arrays import (
    lengths_to_offsets,
    merge_spans,
    offsets_to_segment_ids,
    spread,
    build_struct_lists,
    unpack_column,
)
from waypost.llm.batches import BatchAnnotator, annotate, iter_query_blocks
from waypost.llm.columns import replace_spans, text_or_empty
from waypost.llm.fm_index import FmIndex
from waypost.llm.words import ASCII_NON_ALPHANUMERICS, TokenizedBatch, split_words
from waypost.storage.scratch import IterationCheckpointer

_SPANS_TYPE = (
    "array<struct<start: bigint, end: bigint, first_word: bigint, end_word: bigint>>"
)
_MATCH_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_SPANS_TYPE}"
)
_SHARD_BYTES = 4 * 2**20
_END_OF_DOCUMENT, _FIRST_WORD = 1, 2


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    block_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with `benchmark_df` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A phrase
    is an n-gram of `window` words from an item, or the whole item if it is shorter. A word in a
    document is matched if it is part of an occurrence of a phrase. The added columns are:

    - `n_words` and `n_hit`: the document's total and matched word counts;
    - `item_ids`: the sorted IDs, as strings, of the items with a matching phrase;
    - `spans`: the maximal runs of matched words, as end-exclusive code point and word offsets;
    - `contaminated`: whether there is a match and at least `min_percent` percent of the words are matched.

    Documents and items with null or empty text have no words. An item with a null ID still matches
    but is omitted from `item_ids`, and duplicate items count once. `doc_id` is not used, and duplicate
    documents are each annotated.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    )
    annotated_df = docs_df.drop("item_ids", "spans").withColumns(
        {
            "item_ids": F.array().cast("array<string>"),
            "spans": F.array().cast(_SPANS_TYPE),
        }
    )
    checkpointer = IterationCheckpointer(docs_df.sparkSession, "contamination")
    for block_index, block in enumerate(
        iter_query_blocks(items_df, "octet_length(text) + 64", block_bytes)
    ):
        annotated_df = _search_block(
            checkpointer.store(annotated_df) if block_index else annotated_df,
            block,
            window,
        )
    return annotated_df.withColumn(
        "contaminated",
        F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent:d} * n_words"),
    )


def decontaminate(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop contaminated documents and remove matched spans from the rest, preserving the input columns.

    See `find_contamination` for the matching rules. A document with no match is unchanged, even if its text is null.
    """
    metadata = F.struct("*").withField("text", F.lit(""))
    annotated_df = find_contamination(
        docs_df.select("text", metadata.alias("document")),
        benchmark_df,
        window,
        min_percent,
    )
    clean_text = replace_spans(F.col("text"), F.col("spans"), lambda _: F.lit(""))
    clean_df = annotated_df.filter("NOT contaminated").select(
        F.col("document").withField("text", clean_text).alias("document")
    )
    return clean_df.select("document.*")


def _search_block(annotated_df: DataFrame, items: pa.Table, window: int) -> DataFrame:
    broadcast_items = annotated_df.sparkSession.sparkContext.broadcast(items)

    def make_annotator() -> BatchAnnotator:
        phrases = _BenchmarkPhrases(broadcast_items.value, window)
        return lambda shard: _match_phrases(shard, phrases)

    return annotate(annotated_df, _MATCH_SCHEMA, make_annotator, "text", _SHARD_BYTES)


class _BenchmarkPhrases:
    """The phrases in a block of benchmark items, stored as ranges of word offsets."""

    def __init__(self, items: pa.Table, window: int):
        self._item_ids = items["item_id"].to_pylist()
        self._words = split_words(items["text"], ASCII_NON_ALPHANUMERICS)
        item_starts = self._words.text_bounds[:-1]
        lengths = np.diff(self._words.text_bounds)
        phrase_counts = np.where(lengths > 0, np.maximum(lengths - window + 1, 1), 0)
        self._items = offsets_to_segment_ids(lengths_to_offsets(phrase_counts))
        self._starts = spread(item_starts, item_starts + phrase_counts)
        self._stops = self._starts + np.minimum(lengths, window)[self._items]

    def occurrences(
        self, words: TokenizedBatch
    ) -> tuple[np.ndarray, np.ndarray, dict[int, set]]:
        """Return the start and end word offsets of phrase matches in a shard, and the matched item IDs per document."""
        index = FmIndex(
            np.insert(
                words.numbers + _FIRST_WORD, words.text_bounds[1:], _END_OF_DOCUMENT
            )
        )
        shard_id_lookup = pc.fill_null(
            pc.index_in(self._words.vocabulary, words.vocabulary), -1
        ).to_numpy()
        word_ids = shard_id_lookup[self._words.numbers]
        oov_prefix_sums = lengths_to_offsets(word_ids < 0)
        candidates = np.flatnonzero(
            oov_prefix_sums[self._starts] == oov_prefix_sums[self._stops]
        )
        starts = self._starts[candidates]
        stops = self._stops[candidates]
        low, high = index.search(word_ids + _FIRST_WORD, starts, stops)

        # Identical phrases share a suffix array range, so deduplicate the ranges and locate each only once.
        has_match = low < high
        matches, inverse = np.unique(
            np.stack([low, high, stops - starts], 1)[has_match],
            axis=0,
            return_inverse=True,
        )
        low, high, lengths = matches.T
        item_ids_by_match = defaultdict(set)
        for match_index, item_index in zip(
            inverse.tolist(), self._items[candidates[has_match]].tolist()
        ):
            item_ids_by_match[match_index].add(self._item_ids[item_index])

        positions = index.locate(spread(low, high))
        match_indices = offsets_to_segment_ids(lengths_to_offsets(high - low))
        doc_indices = (
            np.searchsorted(
                words.text_bounds + np.arange(len(words.text_bounds)),
                positions,
                "right",
            )
            - 1
        )
        item_ids_by_doc = defaultdict(set)
        for doc_index, match_index in set(
            zip(doc_indices.tolist(), match_indices.tolist())
        ):
            item_ids_by_doc[doc_index] |= item_ids_by_match[match_index] - {None}
        match_starts = positions - doc_indices
        return match_starts, match_starts + lengths[match_indices], item_ids_by_doc


def _match_phrases(shard: pa.RecordBatch, phrases: _BenchmarkPhrases) -> list[pa.Array]:
    """Match one block of phrases against a shard and merge the results with those from previous blocks."""
    words = split_words(shard["text"], ASCII_NON_ALPHANUMERICS)
    starts, ends, item_ids_by_doc = phrases.occurrences(words)
    item_ids = shard["item_ids"].to_pylist()
    for doc_index, matched_ids in item_ids_by_doc.items():
        item_ids[doc_index] = sorted(matched_ids.union(item_ids[doc_index]))

    previous_spans = shard["spans"].flatten()
    doc_word_offsets = np.repeat(
        words.text_bounds[:-1], pc.list_value_length(shard["spans"]).to_numpy()
    )
    doc_indices, starts, ends = merge_spans(
        np.append(
            starts, doc_word_offsets + previous_spans.field("first_word").to_numpy()
        ),
        np.append(ends, doc_word_offsets + previous_spans.field("end_word").to_numpy()),
        words.text_bounds,
    )

    text_bytes, doc_byte_offsets = unpack_column(shard["text"])
    continuation_offsets = np.flatnonzero(text_bytes & 0xC0 == 0x80)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    doc_starts = to_code_point_offsets(doc_byte_offsets[doc_indices])
    spans = build_struct_lists(
        len(shard),
        doc_indices,
        start=to_code_point_offsets(words.starts[starts]) - doc_starts,
        end=to_code_point_offsets(words.stops[ends - 1]) - doc_starts,
        first_word=starts - words.text_bounds[doc_indices],
        end_word=ends - words.text_bounds[doc_indices],
    )
    hit_counts = np.bincount(doc_indices, ends - starts, len(shard)).astype(np.int64)
    return [
        pa.array(np.diff(words.text_bounds)),
        pa.array(hit_counts),
        pa.array(item_ids, pa.list_(pa.string())),
        spans,
    ]
