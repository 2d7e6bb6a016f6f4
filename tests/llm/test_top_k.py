import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import assert_matches_sql, make_df
from waypost.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from waypost.llm.top_k import quantize, top_k


def search(spark, queries, candidates, k, **options):
    def make_vectors_df(rows, id_column):
        schema = pa.schema([(id_column, pa.int64()), ("vector", pa.list_(pa.int64()))])
        return (
            make_df(spark, rows, schema)
            .withColumns({"score": F.lit("x"), "id": F.lit("y")})
            .repartition(3)
        )

    return collect_sorted_rows(
        top_k(
            make_vectors_df(queries, "query_id"),
            make_vectors_df(candidates, "vec_id"),
            k,
            **options,
        )
    )


def brute_force(queries, candidates, k):
    def filter_valid(rows):
        return [
            (vec_id, tuple(vector))
            for vec_id, vector in rows
            if vec_id is not None and vector is not None and None not in vector
        ]

    for query_id, query in set(filter_valid(queries)):
        dot_products = [
            (sum(a * b for a, b in zip(query, candidate)), vec_id)
            for vec_id, candidate in filter_valid(candidates)
            if vec_id != query_id
        ]
        ranked = sorted(
            (-max(min(score, 2**61), -(2**61)), vec_id)
            for score, vec_id in dot_products
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(
    ("spread", "k", "block_bytes"),
    [(2, 5, 60_000), (300, 40, 2**20), (2**31, 3, 2**20)],
)
def test_top_k_matches_brute_force(spark, spread, k, block_bytes):
    rng = random.Random(spread)
    rows = [
        (vec_id, [rng.randint(-spread, spread) for _ in range(6)])
        for vec_id in range(-200, 200)
    ]
    rows += [(1_000 + i, rows[0][1]) for i in range(200)]
    rows += [
        (None, [1] * 6),
        (2_000, None),
        (2_020, [1, None]),
        (2_040, []),
        (2_060, [spread] * 9),
        rows[20],
        rows[1],
    ]
    queries = [row for row in rows if row[0] is None or row[0] % 20 == 0]
    assert_same_rows(
        search(spark, queries, rows, k, block_bytes=block_bytes),
        brute_force(queries, rows, k),
    )


def test_handles_fewer_than_k_candidates_and_negative_scores(spark):
    rows = [(1, [100, 0]), (2, [-100, 0]), (3, [-70, 70])]
    assert search(spark, rows[:1], rows, 5) == [(1, 1, 3, -7_000), (1, 2, 2, -10_000)]


@pytest.mark.parametrize(
    ("queries", "candidates"),
    [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])],
)
def test_returns_no_rows_for_empty_input_or_self_match(spark, queries, candidates):
    assert search(spark, queries, candidates, 5) == []


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [
        [0.5, -0.001, 0.999],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [],
        [3e38],
    ]
    embeddings_df = make_df(
        spark,
        [(vector,) for vector in vectors],
        pa.schema([("embedding", pa.list_(pa.float32()))]),
    )
    actual = [
        row[0] for row in embeddings_df.select(quantize(F.col("embedding"))).collect()
    ]
    assert actual == [[128, -1, 255], None, None, None, None, [], [2**61]]


def test_report_matches_reference_sql(spark, large_data):
    assert_matches_sql(
        nearest_embeddings(spark, large_data), NEAREST_EMBEDDINGS_SQL, large_data
    )
