"""Test the array algorithms against pure Python reference implementations."""

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from waypost.llm.arrays import (
    RankedBits,
    pack_column,
    spread,
    stable_sort,
    unpack_column,
)
from waypost.llm.batches import rebatch_by_key
from waypost.llm.fm_index import FmIndex
from waypost.llm.logistic import SparseIndicators, fit_lasso, softmax
from waypost.llm.perfect_hash import PerfectHash
from waypost.llm.shingle_sets import compute_signatures
from waypost.llm.suffix_array import compute_lcp_array, suffix_array
from waypost.llm.words import ASCII_SPACES, split_words

fast_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"ab" * 20, b"a" * 45]), max_size=30
)


@fast_settings
@given(repetitive_bytes.map(b"".join))
def test_suffix_array_sorts_all_suffixes(text):
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


@fast_settings
@given(repetitive_bytes.map(b"".join), st.integers(1, 70))
def test_lcp_array_on_partially_sorted_suffixes(text, limit):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data, limit)
    prefixes = [text[start : start + limit] for start in order]
    assert prefixes == sorted(prefixes)
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert compute_lcp_array(data, order, limit).tolist() == expected


@fast_settings
@given(
    st.lists(st.integers(1, 5), max_size=200),
    st.lists(st.integers(1, 5), min_size=1, max_size=4),
)
def test_fm_index_locates_every_occurrence(text, pattern):
    text = [1, 2, 3, 4, 5, *text]
    index = FmIndex(np.array(text))
    low, high = index.search(np.array(pattern), np.array([0]), np.array([len(pattern)]))
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(spread(low, high))) == expected


@fast_settings
@given(st.lists(st.none() | st.text("aB É\t\n\x00", max_size=12), max_size=6))
def test_split_words_respects_text_boundaries(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], ASCII_SPACES)
    tokens = words.vocabulary.take(words.numbers).to_pylist()
    actual = [
        tokens[start:stop]
        for start, stop in zip(words.text_bounds, words.text_bounds[1:])
    ]
    assert actual == [
        re.findall(rb"\S+", (text or "").encode().lower()) for text in texts
    ]


@fast_settings
@given(
    st.sets(st.integers(0, 2**64 - 1), min_size=1),
    st.sets(st.integers(0, 2**64 - 1)),
    st.sets(st.integers(0, 999)),
)
def test_signature_hamming_distance_never_exceeds_symmetric_difference(
    common, left_only, right_only
):
    left = common | left_only
    right = common | right_only
    offsets = np.array([0, len(left), len(left) + len(right)])
    bitmaps = compute_signatures(np.array([*left, *right], np.uint64), offsets)
    assert np.bitwise_count(bitmaps[0] ^ bitmaps[1]).sum() <= len(left ^ right)


@fast_settings
@given(st.lists(st.integers(0, 6), max_size=30).map(sorted), st.integers(1, 5))
def test_rebatch_never_splits_a_key_across_batches(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    groups = [table["key"].to_pylist() for table in rebatch_by_key(batches, "key")]
    assert sum(groups, []) == keys
    assert sum(len(set(group)) for group in groups) == len(set(keys))


@pytest.mark.parametrize("size", [0, 1, 2, 64, 50_000])
def test_perfect_hash_is_minimal_and_compact(size):
    high = np.arange(size, dtype=np.uint64) % 7
    low = np.arange(size, dtype=np.uint64) // 7
    perfect_hash = PerfectHash.build(high, low)
    assert sorted(perfect_hash.slots(high, low)) == list(range(size))
    assert 8 * perfect_hash.bits.words.nbytes <= 3.2 * size + 128


@pytest.mark.parametrize("top", [5, 2**63])
def test_stable_sort_with_narrow_and_wide_keys(top):
    keys = np.tile(np.random.default_rng(0).integers(0, top, 50, np.uint64), 3)
    sorted_keys, order = stable_sort(keys)
    assert (
        order.tolist() == np.argsort(keys, kind="stable").tolist()
        and (sorted_keys == keys[order]).all()
    )


def test_bit_rank_matches_prefix_sums_including_end_position():
    flags = np.random.default_rng(0).random(128) < 0.5
    assert RankedBits.of(flags).rank(np.arange(129)).tolist() == [0, *np.cumsum(flags)]


def test_unpack_column_handles_sliced_arrays():
    values, offsets = unpack_column(
        pack_column(np.arange(6), np.array([0, 2, 2, 6]))[1:], np.int64
    )
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4, 5], [0, 0, 4])


def test_lasso_satisfies_optimality_conditions_on_dense_and_sparse_features():
    rng = np.random.default_rng(0)
    features = (rng.random((2_000, 12)) < 0.3).astype(np.float32)
    labels = np.eye(2)[
        (rng.random(2_000) < 1 / (1 + np.exp(1 - 3 * features[:, 0]))).astype(int)
    ]
    weights, intercepts = fit_lasso(features, labels, 0.02)
    gradient = (
        features.T @ (softmax(features @ weights + intercepts) - labels) / len(labels)
    )
    assert weights[0, 1] > 0 and not weights[1:].any()
    assert np.abs(gradient).max() == pytest.approx(0.02, abs=1e-3)
    sparse_weights, _ = fit_lasso(
        SparseIndicators(*np.nonzero(features), features.shape), labels, 0.02
    )
    assert sparse_weights == pytest.approx(weights, abs=1e-3)
