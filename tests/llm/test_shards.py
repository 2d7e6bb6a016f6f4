"""Data skew tests: a duplicated row that makes up a third of the corpus must not overload a task or change results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_physical_plan,
    generate_text,
)
from waypost.llm.jaccard import drop_near_duplicates
from waypost.llm.lines import drop_frequent_lines
from waypost.llm.repeats import remove_repeats
from waypost.llm.shards import DocumentShards
from waypost.llm.warc import read_archives, resolve_revisits, write_archives

SHARD_BYTES = 16_000


def make_skewed_rows():
    """Build a corpus with two heavily duplicated rows and other rows that share their IDs and parts of their text."""
    first_hot_text = f"{generate_text(0, 30)}\n{generate_text(1, 30)}"
    second_hot_text = generate_text(2, 60)
    rows = [(doc_id, generate_text(100 + doc_id, 60)) for doc_id in range(300)]
    rows += [
        (None, f"{generate_text(1, 30)}\n{generate_text(seed, 30)}")
        for seed in range(3, 9)
    ]
    rows += [
        (7, f"{generate_text(2, 30)} {generate_text(seed, 30)}")
        for seed in range(9, 15)
    ]
    return [
        *rows,
        *[(None, first_hot_text)] * 300,
        *[(7, second_hot_text)] * 300,
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize("broadcasts", [True, False])
def test_skewed_rows_are_distributed_across_shards_with_all_columns(
    spark, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("as_if_huge")
    extra_columns = {"number": F.lit("n"), "stays": F.lit(None), "a.b": F.lit(2)}
    shards = DocumentShards.of(
        make_documents_df(spark, make_skewed_rows()).withColumns(extra_columns),
        SHARD_BYTES,
    )
    shard_sizes = dict(
        shards.rows.groupBy("shard")
        .agg(F.sum(F.octet_length("document.text")))
        .collect()
    )
    assert max(shard_sizes.values()) < 2 * SHARD_BYTES
    assert set(shard_sizes) <= set(range(shards.count))
    assert_same_rows(
        collect_sorted_rows(shards.rows.select("document.*")),
        [(*row, "n", None, 2) for row in make_skewed_rows()],
    )


@pytest.mark.parametrize("operator", [drop_frequent_lines, remove_repeats])
def test_sharding_duplicate_rows_does_not_change_results(spark, operator):
    docs_df = make_documents_df(spark, make_skewed_rows())
    small_shards_df, large_shards_df = (
        operator(docs_df, shard_bytes=size).drop("spans")
        for size in (SHARD_BYTES, 2**22)
    )
    assert_same_rows(
        collect_sorted_rows(small_shards_df), collect_sorted_rows(large_shards_df)
    )


def test_duplicates_are_partially_aggregated_before_single_document_shuffle(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, make_skewed_rows()))
    downstream_plan, partial_aggregate, _ = get_physical_plan(
        deduplicated_df
    ).partition("partial_first(document")
    assert partial_aggregate and downstream_plan.count("Exchange") == 1
    assert_same_rows(collect_sorted_rows(deduplicated_df), set(make_skewed_rows()))


@pytest.mark.parametrize(("min_bytes", "revisits"), [(0, 599), (100, 0)])
def test_heavily_duplicated_page_is_archived_by_multiple_tasks(
    spark, as_if_huge, configure, tmp_path, min_bytes, revisits
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [*[(7, "<p>again</p>")] * 600, (8, "<p>once</p>")]
    pages_df = make_documents_df(spark, rows).selectExpr(
        "doc_id AS page_id", "NULL AS url", "text AS html"
    )
    write_archives(pages_df, str(tmp_path / "archives"), min_bytes)
    records = resolve_revisits(
        read_archives(spark, str(tmp_path / "archives"))
    ).collect()
    assert Counter(
        (record.page_id, record.payload.decode()) for record in records
    ) == Counter(rows)
    assert [
        record.refers_to for record in records if record.record_type == "revisit"
    ] == [7] * revisits
    assert len({record.record_id for record in records}) == len(rows)
    assert max(Counter(record.archive for record in records).values()) < 200
