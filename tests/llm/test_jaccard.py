import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    make_documents_df,
    generate_text,
)
from waypost.llm import jaccard
from waypost.llm.jaccard import drop_near_duplicates, similar_pairs, similarity_groups
from waypost.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups


def get_shingles(text, width):
    words = (text or "").encode().lower().split()
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def find_similarity_edges(rows, width, threshold):
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and Fraction(overlap, len(left) + len(right) - overlap) >= Fraction(
            str(threshold)
        ):
            yield a, b, overlap / (len(left) + len(right) - overlap)


def brute_force(rows, width=5, threshold=0.75):
    groups = list(range(len(rows)))
    for a, b, _ in find_similarity_edges(rows, width, threshold):
        groups = [groups[a] if group == groups[b] else group for group in groups]
    for (doc_id, text), doc_group in zip(rows, groups):
        member_ids = [
            member_id
            for (member_id, _), group in zip(rows, groups)
            if group == doc_group
        ]
        yield doc_id, len(get_shingles(text, width)), min(
            set(member_ids) - {None}, default=None
        ), len(member_ids)


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def make_near_duplicate_rows():
    """Generate borderline duplicates, a chain, prefixes across a band boundary, a shared passage and short texts."""
    rng = random.Random(0)
    words = generate_text(1, 400).split()
    texts = [
        apply_random_edits(generate_text(2, 120), rng.randrange(1, 5), rng)
        for _ in range(60)
    ]
    texts += [" ".join(words[start : start + 74]) for start in range(0, 300, 10)]
    texts += [
        " ".join(generate_text(3, 200).split()[:length])
        for length in (49, 64, 65, 84, 112, 160, 200)
    ]
    texts += [
        f"{generate_text(4, 80)} {generate_text(100 + i, i)}" for i in range(4, 40)
    ]
    texts += [
        "one two",
        "ONE \t two",
        "two one",
        "one two three",
        "É",
        "é",
        "la " * 9,
        "la " * 50,
        texts[0],
        texts[0],
    ]
    texts += [generate_text(5, 60_000), generate_text(5, 60_000) + " more"]
    return [
        *zip(rng.sample(range(1_000), len(texts)), texts),
        *EDGE_CASE_ROWS,
        (9_006, None),
        (None, texts[1]),
    ]


def test_groups_match_brute_force(spark):
    rows = make_near_duplicate_rows()
    assert_same_rows(
        collect_sorted_rows(similarity_groups(make_documents_df(spark, rows))),
        brute_force(rows),
    )


def test_groups_match_brute_force_with_small_tiles_and_custom_parameters(
    spark, as_if_huge
):
    rows = [(i, generate_text(i, 6 + i % 25, 6)) for i in range(150)]
    result = similarity_groups(
        make_documents_df(spark, rows), 2, 0.6, shard_bytes=1_500, tile_shingles=4_000
    )
    assert_same_rows(collect_sorted_rows(result), brute_force(rows, 2, 0.6))


def test_pairs_match_brute_force(spark):
    rows = [row for row in make_near_duplicate_rows() if row[0] is not None]
    distinct = sorted(
        (doc_id, text)
        for text, doc_id in {t: d for d, t in sorted(rows, key=lambda r: -r[0])}.items()
    )
    expected = [
        (distinct[a][0], distinct[b][0], similarity)
        for a, b, similarity in find_similarity_edges(distinct, 5, 0.75)
    ]
    assert any(similarity == 0.75 for *_, similarity in expected)
    assert_same_rows(
        collect_sorted_rows(
            similar_pairs(make_documents_df(spark, rows), tile_shingles=8_000)
        ),
        expected,
    )


def test_large_near_duplicate_group_needs_about_one_tile_assignment_per_document(
    spark, monkeypatch
):
    rng = random.Random(0)
    assignment_counts = []
    original_compare = jaccard._SimilarityJoin._compare

    def compare_spy(join, assignments, every_link):
        assignment_counts.append(assignments.distinct().count())
        return original_compare(join, assignments, every_link)

    monkeypatch.setattr(jaccard._SimilarityJoin, "_compare", compare_spy)
    rows = [
        (i, apply_random_edits(generate_text(0, 150), 1, rng)) for i in range(3_000)
    ]
    groups = similarity_groups(make_documents_df(spark, rows), tile_shingles=40_000)
    assert Counter(row.component_id for row in groups.collect()) == {0: 3_000}
    assert sum(assignment_counts) < 3_300


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (5, generate_text(0, 90)),
        (3, generate_text(0, 90) + " end"),
        (4, generate_text(0, 90)),
        (9_006, None),
        *EDGE_CASE_ROWS,
    ]
    extra_columns = {
        "digest": F.lit("d"),
        "identity": F.lit("i"),
        "component_id": F.lit("c"),
        "shard": F.lit("s"),
    }
    result = drop_near_duplicates(
        make_documents_df(spark, rows).withColumns(extra_columns)
    )
    assert_same_rows(
        collect_sorted_rows(result),
        [(*row, *"dics") for row in set(rows) if row[0] not in (4, 5)],
    )


def test_empty_table(spark):
    assert similarity_groups(make_documents_df(spark, [])).count() == 0


def test_report_matches_reference_sql(spark, medium_data):
    assert_matches_sql(
        near_duplicate_groups(spark, medium_data),
        NEAR_DUPLICATE_GROUPS_SQL,
        medium_data,
    )
