import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_physical_plan,
    generate_text,
    read_parquet_rows,
)
from waypost.llm.queries import repeated_passages
from waypost.llm.repeats import remove_repeats


def brute_force(rows, min_length):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removal_mask[start : start + min_length] = b"\x01" * min_length
            seen.add(data[start : start + min_length])
        spans = [match.span() for match in re.finditer(b"\x01+", removal_mask)]
        yield doc_id, len(data), sum(removal_mask), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def collect_results(df):
    rows = df.select("doc_id", "n_bytes", "n_removed", "spans", "kept").collect()
    return [
        (*row[:3], [tuple(span) for span in row.spans], bytes(row.kept)) for row in rows
    ]


def make_overlapping_documents(count):
    """Build documents from overlapping slices of a few passages, plus a shared phrase in varying contexts."""
    rng = random.Random(count)
    passages = [
        generate_text(1, 80),
        generate_text(2, 80).replace("w", "ü"),
        "ab" * 200,
        "\x00" * 300,
    ]

    def sample_slice():
        return rng.choice(passages)[rng.randrange(200) :][: rng.randrange(60, 260)]

    texts = [
        f"{sample_slice()}{generate_text(n, 3, 4)} {generate_text(3, 15)} {generate_text(-n - 1, 5, 3)}{sample_slice()}"
        for n in range(count)
    ]
    return list(zip(rng.sample(range(count * 2), count), texts))


@pytest.mark.parametrize(
    ("length", "options"),
    [
        (100, {}),
        (100, {"shard_bytes": 5_000, "merge_runs": 5}),
        (1, {}),
        (7, {"merge_runs": 50}),
        (300, {}),
    ],
)
def test_removed_bytes_match_brute_force(spark, configure, length, options):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    rows = [
        *make_overlapping_documents(200),
        *EDGE_CASE_ROWS,
        (500, generate_text(1, 80)),
        (500, generate_text(1, 80)),
        (501, generate_text(1, 80)),
    ]
    assert_same_rows(
        collect_results(
            remove_repeats(make_documents_df(spark, rows), length, **options)
        ),
        brute_force(rows, length),
    )


def test_respects_minimum_length_and_document_boundaries(spark):
    text = generate_text(0, 100)
    rows = [
        (1, text[:150]),
        (2, text[150:300]),
        (3, text[:99]),
        (4, text[10:110]),
        (5, text[100:200]),
        (6, "z" * 101),
    ]
    actual = sorted(collect_results(remove_repeats(make_documents_df(spark, rows))))
    assert [row[3] for row in actual] == [[], [], [], [(0, 100)], [], [(1, 101)]]


def test_handles_long_texts_and_column_name_collisions_with_single_text_shuffle(spark):
    long_text = generate_text(0, 50_000)
    rows = [
        (1, long_text),
        (2, f"{long_text[1_000:200_000]}|{long_text[150_000:]}"),
        (3, "la " * 40_000),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"shard": F.lit("s"), "document": F.lit("d"), "kept": F.lit(0)}
    )
    result_df = remove_repeats(docs_df, shard_bytes=50_000)
    assert result_df.columns == [
        "doc_id",
        "text",
        "shard",
        "document",
        "n_bytes",
        "n_removed",
        "spans",
        "kept",
    ]
    assert_same_rows(collect_results(result_df), brute_force(rows, 100))
    result_df.collect()
    assert get_physical_plan(result_df).count("ReusedExchange") == 2


def test_empty_table(spark):
    assert remove_repeats(make_documents_df(spark, [])).count() == 0


def test_report_matches_brute_force_on_stored_documents(spark, small_data):
    expected = brute_force(
        read_parquet_rows(small_data, "documents", "doc_id", "text"), 100
    )
    expected_report = [
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest()) for row in expected
    ]
    assert_same_rows(
        collect_sorted_rows(repeated_passages(spark, small_data)), expected_report
    )
