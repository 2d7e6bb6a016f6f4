import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    make_documents_df,
    get_physical_plan,
)
from waypost.llm.lines import build_line_index, drop_frequent_lines
from waypost.llm.queries import FREQUENT_LINES_SQL, frequent_lines
from waypost.settings import BROADCAST_ROWS
from waypost.storage.scratch import materialize_measured


def key_of(line):
    return line.strip(" \t\n\v\f\r").encode().lower().decode()


def brute_force(rows, min_documents, min_length=1, counted=None):
    doc_freq = Counter(
        key
        for _, text in counted or rows
        for key in set(map(key_of, (text or "").split("\n")))
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained = [
            line
            for line in lines
            if doc_freq[key_of(line)] < min_documents or len(key_of(line)) < min_length
        ]
        yield doc_id, None if text is None else "\n".join(retained), len(lines), len(
            lines
        ) - len(retained)


def make_multiline_rows(seed):
    rng = random.Random(seed)

    def generate_line():
        text = rng.choice(
            [
                "Menu",
                "",
                "ÉÉ",
                "éé",
                "\u00a0menu",
                f"line {int(rng.paretovariate(0.3))}",
            ]
        )
        return (
            rng.choice(["", " ", "\t"])
            + rng.choice([text, text.upper()])
            + rng.choice(["", "\r"])
        )

    return [
        (i, "\n".join(generate_line() for _ in range(rng.randrange(1, 20))))
        for i in range(400)
    ]


@pytest.mark.parametrize(
    ("min_documents", "min_length", "shard_bytes"),
    [(10, 1, 2**20), (2, 3, 2**15), (3, 0, 2**20)],
)
def test_dropped_lines_match_brute_force(spark, min_documents, min_length, shard_bytes):
    rows = [
        *make_multiline_rows(0),
        *EDGE_CASE_ROWS,
        (1_000, "only here\n" * 50),
        (1_001, "\n".join(map(str, range(100_000)))),
    ]
    rows += [(2_000 + i, "in ten\n" + ("in nine" if i else "")) for i in range(10)]
    result = drop_frequent_lines(
        make_documents_df(spark, rows),
        min_documents,
        min_length,
        shard_bytes=shard_bytes,
    )
    assert_same_rows(
        collect_sorted_rows(result), brute_force(rows, min_documents, min_length)
    )


def reads_of_shuffled_text(plan):
    is_text_exchange = (
        plan.nodeName().endswith("Exchange")
        and "text:string" in plan.schema().catalogString()
    )
    children = (plan.children().apply(i) for i in range(plan.children().size()))
    return is_text_exchange + sum(map(reads_of_shuffled_text, children))


@pytest.mark.parametrize(("broadcast_rows", "reads"), [(2, 0), (1, 1)])
def test_text_is_shuffled_once_and_only_above_broadcast_threshold(
    spark, configure, broadcast_rows, reads
):
    configure(
        {BROADCAST_ROWS.key: broadcast_rows, "spark.sql.adaptive.enabled": "false"}
    )
    result = drop_frequent_lines(
        make_documents_df(spark, [(i, f"Menu\n{i}\nImprint") for i in range(50)])
    )
    assert reads_of_shuffled_text(result._jdf.queryExecution().executedPlan()) == reads
    assert_same_rows(
        collect_sorted_rows(result), [(i, str(i), 3, 2) for i in range(50)]
    )


@pytest.mark.parametrize("broadcast_rows", [BROADCAST_ROWS.default, 0])
def test_edge_cases_match_brute_force_with_and_without_shuffle(
    spark, configure, broadcast_rows
):
    configure({BROADCAST_ROWS.key: broadcast_rows})
    rows = [
        *EDGE_CASE_ROWS,
        (None, None),
        (None, "Menu\nown line"),
        (9005, "menu\n\nanother"),
        (1, " MENU"),
    ]
    result = drop_frequent_lines(make_documents_df(spark, rows), 2)
    assert ("Exchange" in get_physical_plan(result)) == (broadcast_rows == 0)
    assert_same_rows(collect_sorted_rows(result), brute_force(rows, 2))


def test_index_build_and_probe_share_one_shuffle_and_match_prebuilt_index(
    spark, monkeypatch
):
    plans = []

    def record_plan(df, label, **metrics):
        plans.append(get_physical_plan(df))
        return materialize_measured(df, label, **metrics)

    monkeypatch.setattr("waypost.llm.lines.materialize_measured", record_plan)
    docs = make_documents_df(spark, [*make_multiline_rows(0), *EDGE_CASE_ROWS])
    result = drop_frequent_lines(docs, 2)
    assert plans[0].count("Exchange hashpartitioning(key_range") == 1
    assert_same_rows(
        collect_sorted_rows(result),
        collect_sorted_rows(drop_frequent_lines(docs, 2, index=build_line_index(docs))),
    )


def test_null_type_text_column_stays_null(spark):
    assert drop_frequent_lines(
        spark.sql("SELECT 1L AS doc_id, NULL AS text")
    ).collect() == [(1, None, 1, 0)]


def test_preserves_invalid_utf8_bytes(spark):
    # Synthetic malformed text: an invalid UTF-8 byte and the row id, followed by a shared line.
    docs = spark.range(2).selectExpr(
        "id AS doc_id", "concat(string(X'FF'), id, '\\nmenu') AS text"
    )
    assert collect_sorted_rows(
        drop_frequent_lines(docs, 2).selectExpr("hex(text)", "n_dropped")
    ) == [("FF30", 1), ("FF31", 1)]


def test_persisted_index_is_compact_and_reusable_on_other_documents(spark, tmp_path):
    indexed_rows = [
        *make_multiline_rows(0),
        (-1, "\n".join(f"known {i}" for i in range(20_000))),
    ]
    build_line_index(make_documents_df(spark, indexed_rows)).write.parquet(
        str(tmp_path / "index")
    )
    index = spark.read.parquet(str(tmp_path / "index"))
    assert (
        index.selectExpr(
            "sum(length(bits) + length(fingerprints) + length(counts))"
        ).first()[0]
        < 7 * 20_500
    )
    rows = [
        *make_multiline_rows(1),
        (-1, "\n".join(f"unseen {i}" for i in range(20_000))),
    ]
    result = drop_frequent_lines(
        make_documents_df(spark, rows), 1, index=index, shard_bytes=10_000
    )
    assert_same_rows(
        collect_sorted_rows(result), brute_force(rows, 1, counted=indexed_rows)
    )


def test_preserves_extra_columns_unless_names_collide(spark):
    extra_columns = {
        "N_LINES": F.lit("x"),
        "shard": F.array(F.lit(1)),
        "row_hash": F.lit(None),
        "a.b": F.lit(2),
    }
    result = drop_frequent_lines(
        make_documents_df(spark, [(1, "a\nb")]).withColumns(extra_columns)
    )
    assert result.columns == [
        "doc_id",
        "shard",
        "row_hash",
        "a.b",
        "text",
        "n_lines",
        "n_dropped",
    ]
    assert result.collect() == [(1, [1], None, 2, "a\nb", 2, 0)]


def test_empty_table(spark):
    assert drop_frequent_lines(make_documents_df(spark, [])).count() == 0


def test_report_matches_reference_sql(spark, medium_data):
    assert_matches_sql(
        frequent_lines(spark, medium_data), FREQUENT_LINES_SQL, medium_data
    )
