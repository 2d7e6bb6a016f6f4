import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_physical_plan,
    generate_text,
    read_parquet_rows,
    make_df,
)
from waypost.llm.quality import (
    filter_by_quality_score,
    score_quality,
    text_statistics,
    train_quality_rules,
)
from waypost.llm.queries import quality_scores
from waypost.llm.rule_ensemble import RuleEnsemble
from waypost.llm.samples import bounded_sample

LABEL_SCHEMA = pa.schema([("doc_id", pa.int64()), ("quality", pa.int32())])


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_text_statistics_match_hand_computed_values(spark):
    actual = (
        spark.range(1)
        .select(text_statistics(F.lit("A cat, a cat.\n\nNo 7 ###\nNo 7 ###")))
        .first()[0]
        .asDict()
    )
    assert actual == pytest.approx(
        {
            "words": 10,
            "characters_per_word": 3.2,
            "words_per_line": 10 / 3,
            "single_character_words": 0.4,
            "short_words": 0.4,
            "distinct_words": 0.7,
            "distinct_word_pairs": 0.8,
            "distinct_lines": 2 / 3,
            "finished_lines": 1 / 3,
            "capitals": 3 / 32,
            "digits": 2 / 32,
            "stops_and_commas": 2 / 32,
            "symbols": 6 / 32,
        }
    )


def test_ensemble_learns_conjunction_with_few_rules_and_compiles_to_column(spark):
    rng = np.random.default_rng(0)
    features = {name: rng.random(4_000) for name in "abcd"}
    model = RuleEnsemble.fit(
        features, ((features["a"] > 0.5) & (features["b"] <= 0.4)).astype(int)
    )
    assert len(model.weights) <= 20 and re.search(
        r"if a > 0\.[45]\d* and b <= 0\.[34]", str(model)
    )
    points_df = spark.sql(
        "VALUES (.9D, .1D, .5D, .5D), (.9, .9, .5, .5), (.1, .1, .5, .5) AS points(a, b, c, d)"
    )
    assert [
        round(row[0])
        for row in points_df.select(model.probability(F.struct("*"))).collect()
    ] == [1, 0, 0]


def test_bounded_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    first, second = (
        collect_sorted_rows(
            bounded_sample(spark.range(0, 9_000, 1, num_partitions), "id", 100, 0)
        )
        for num_partitions in (1, 7)
    )
    assert first == second and len(set(first)) == 100


def test_handles_edge_case_documents_and_labels(spark):
    rows = [
        (doc_id, generate_text(doc_id, 50) if doc_id % 2 else "BUY!! " * (20 + doc_id))
        for doc_id in range(80)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(60)]
    labels += [(1, 1), (2, None), (None, 1), (3, 7), (9_005, 1), (777, 0)]
    docs_df = make_documents_df(
        spark, [*rows, *EDGE_CASE_ROWS, (81, generate_text(0, 200_000, 10**9))]
    )
    docs_df = docs_df.withColumns(
        {"score": F.lit("x"), "quality": F.lit("y"), "words": F.lit("z")}
    )
    model = train_quality_rules(docs_df, make_df(spark, labels, LABEL_SCHEMA))
    scored_df = score_quality(docs_df, model)
    assert scored_df.columns == [
        "doc_id",
        "text",
        "quality",
        "words",
        "score",
        "predicted",
    ]
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(scored_df))
    scored_rows = scored_df.collect()
    assert len(scored_rows) == len(rows) + len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    rows_by_id = {row.doc_id: row for row in scored_rows}
    assert all(rows_by_id[doc_id].predicted == doc_id % 2 for doc_id in range(80))
    assert rows_by_id[9_001].score == rows_by_id[9_002].score
    filtered_df = filter_by_quality_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == sum(
        row.predicted for row in scored_rows
    )


@pytest.mark.parametrize(
    ("rows", "marks"),
    [([], []), (EDGE_CASE_ROWS, []), (EDGE_CASE_ROWS, [(9_001, 1), (9_004, 1)])],
)
def test_keeps_all_documents_without_negative_labels(spark, rows, marks):
    docs_df = make_documents_df(spark, rows)
    assert filter_by_quality_score(
        docs_df, train_quality_rules(docs_df, make_df(spark, marks, LABEL_SCHEMA))
    ).count() == len(rows)


def test_accuracy_on_held_out_documents(spark, large_data):
    labels = dict(read_parquet_rows(large_data, "labels", "doc_id", "quality"))
    scored_rows = quality_scores(spark, large_data).collect()
    assert all(
        row.held_out == held_out(row.doc_id) and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0


def test_held_out_labels_do_not_affect_scores(spark, small_data, tmp_path):
    labels = [
        (doc_id, 1 - label if held_out(doc_id) else label)
        for doc_id, label in read_parquet_rows(
            small_data, "labels", *LABEL_SCHEMA.names
        )
    ]
    pq.write_table(
        pa.table(list(zip(*labels)), LABEL_SCHEMA), tmp_path / "labels.parquet"
    )
    pq.write_table(
        pq.read_table(f"{small_data}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert collect_sorted_rows(
        quality_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(quality_scores(spark, small_data))
