import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    make_documents_df,
    get_physical_plan,
    generate_text,
    make_df,
)
from waypost.llm.decontamination import decontaminate, find_contamination
from waypost.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def make_benchmark_df(spark, items):
    return make_df(
        spark, items, pa.schema([("item_id", pa.int64()), ("text", pa.string())])
    )


def find_word_matches(text):
    return list(WORD_PATTERN.finditer((text or "").encode().lower().decode()))


def brute_force(rows, items, window):
    ngram_index = {}
    for item_id, text in items:
        words = [match[0] for match in find_word_matches(text)]
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        matches = find_word_matches(text)
        words, hits, matched_ids = [match[0] for match in matches], set(), set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - length + 1):
                if ids := ngram_index.get(tuple(words[start : start + length])):
                    hits.update(range(start, start + length))
                    matched_ids |= ids
        starts, ends = sorted(i for i in hits if i - 1 not in hits), sorted(
            i for i in hits if i + 1 not in hits
        )
        spans = [
            (matches[first].start(), matches[last].end(), first, last + 1)
            for first, last in zip(starts, ends)
        ]
        sorted_ids = sorted(str(matched_id) for matched_id in matched_ids - {None})
        yield doc_id, len(words), len(hits), sorted_ids, spans, bool(hits) and 20 * len(
            hits
        ) >= len(words)


@pytest.mark.parametrize(("window", "block_bytes"), [(13, 2**20), (3, 500)])
def test_find_contamination_matches_brute_force(spark, window, block_bytes):
    rng = random.Random(window)
    items = [(i, generate_text(i, 30, 12)) for i in range(2, 8)]
    items += [
        (10, "École W3"),
        (11, "row"),
        (12, None),
        (13, "?!"),
        (None, "lowest id"),
        (14, "la " * 20),
        items[0],
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (1, "la " * 3_000),
        (2, f"{generate_text(0, 200_000)} {items[1][1]}"),
        (3, items[2][1][:30]),
    ]
    rows += [(4, items[2][1][30:]), (5, "ñandú: École, w3! école w3")]
    for i in range(100, 160):
        passage = rng.choice(items[:6])[1].split()[rng.randrange(20) :][
            : rng.randrange(10, 25)
        ]
        rows.append(
            (
                i,
                f"ü {generate_text(i, rng.randrange(500), 12)} {', '.join(passage).upper()} é",
            )
        )
    result = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        window,
        block_bytes=block_bytes,
    )
    actual = [
        (*row[:4], [tuple(span) for span in row.spans], row.contaminated)
        for row in result.drop("text").collect()
    ]
    assert_same_rows(actual, brute_force(rows, items, window))


def test_drops_contaminated_documents_and_removes_overlaps_below_threshold(spark):
    passage = generate_text(1, 13)
    rows = [
        (1, f"{passage} {'x ' * 247}"),
        (2, f"é {passage}. {'x ' * 247}"),
        (3, None),
        (4, "clean"),
    ]
    docs = make_documents_df(spark, rows).withColumns(
        {"spans": F.lit("mine"), "document": F.lit(1), "contaminated": F.lit(2)}
    )
    result = decontaminate(docs, make_benchmark_df(spark, [(1, passage)]))
    assert (
        "Exchange" not in get_physical_plan(result) and result.columns == docs.columns
    )
    assert sorted(result.collect()) == [
        (*row, "mine", 1, 2) for row in [(2, f"é . {'x ' * 247}"), *rows[2:]]
    ]


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a b")])
        ).count()
        == 0
    )
    result = find_contamination(
        make_documents_df(spark, EDGE_CASE_ROWS).withColumn("n_hit", F.lit("x")),
        make_benchmark_df(spark, []),
    )
    assert [row.n_hit for row in result.collect()] == [0] * len(EDGE_CASE_ROWS)


def test_report_matches_reference_sql(spark, medium_data):
    assert_matches_sql(
        benchmark_contamination(spark, medium_data),
        BENCHMARK_CONTAMINATION_SQL,
        medium_data,
    )
