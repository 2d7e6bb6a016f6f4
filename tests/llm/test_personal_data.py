"""All addresses, card, account and phone numbers in these tests are synthetic."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents_df,
    get_physical_plan,
    read_parquet_rows,
)
from waypost.llm.personal_data import find_personal_data, redact
from waypost.llm.queries import personal_data_report

CARD = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_card(match):
    digits = extract_digits(match)[::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RECOGNIZERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def brute_force(rows):
    for doc_id, text in rows:
        spans = sorted(
            (match.start(), recognizer_index, kind, match.end())
            for recognizer_index, (kind, (pattern, is_valid)) in enumerate(
                REFERENCE_RECOGNIZERS.items()
            )
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, end in spans
        )
        counts = [
            sum(span[2] == kind for span in spans) for kind in REFERENCE_RECOGNIZERS
        ]
        yield doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def detect_spans(spark, *texts):
    rows = sorted(
        find_personal_data(make_documents_df(spark, list(enumerate(texts)))).collect()
    )
    return [
        [(span.kind, row.text[span.start : span.end], span.score) for span in row.spans]
        for row in rows
    ]


def test_base_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "x",
        "@",
        ".",
        ".",
        "-",
        " ",
        "+",
        "_",
        "1",
        "25",
        "256",
        "007",
        "1.2.3",
        "🙂",
        "é",
        "\n",
    ]
    fragments += [CARD, "4111111111111112", "+1 (555) 010-9999", " version ", "(", "٣"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(25))))
        for doc_id in range(2_000)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (-1, "".join(rng.choices(fragments, k=60_000))),
        (-2, "9" * 30 + ".1.1.1 0000255.0.0.1"),
    ]
    pq.write_table(
        pa.table(list(zip(*rows)), DOCUMENT_SCHEMA), tmp_path / "documents.parquet"
    )
    assert_same_rows(
        collect_sorted_rows(personal_data_report(spark, str(tmp_path)).drop("spans")),
        brute_force(rows),
    )


def test_matches_are_validated_by_checksum(spark):
    invalid_iban = IBAN.replace("82", "83")
    sin = "social insurance 046 454 286"
    assert detect_spans(
        spark,
        IBAN,
        invalid_iban,
        CARD,
        CARD[:-1] + "2",
        sin,
        sin[:-1] + "7",
        "ssn 000-12-3456",
    ) == [
        [("iban", IBAN, 0.9)],
        [],
        [("card", CARD, 0.8)],
        [],
        [("sin", "046 454 286", 0.65)],
        [],
        [],
    ]


def test_context_words_adjust_score(spark):
    distant_context = "SSN" + " filler" * 8 + " 123-45-6789"
    texts = [
        f"VISA: {CARD}",
        "version 1.2.3.4",
        "123-45-6789 is my SSN",
        distant_context,
        "call (555) 010-9999",
    ]
    assert detect_spans(
        spark, *texts, "recall (555) 010-9999", "call +1 (555) 010-9999"
    ) == [
        [("card", CARD, 1.0)],
        [("ip", "1.2.3.4", 0.55)],
        [("ssn", "123-45-6789", 0.75)],
        [],
        [("local_phone", "(555) 010-9999", 0.65)],
        [],
        [("phone", "+1 (555) 010-9999", 1.0)],
    ]


def test_long_repetitive_inputs_do_not_hang_or_overflow_stack(spark):
    texts = [
        "7" * 300_000 + " @",
        "1 " * 150_000,
        "a" * 300_000 + " b@c.de",
        "a@" + "b." * 100_000 + "c",
    ]
    assert [len(spans) for spans in detect_spans(spark, *texts)] == [0, 0, 1, 1]


def test_redaction_handles_overlaps_and_multibyte_characters(spark):
    rows = [(1, f"\ufeff🙂 a@b.cd\ufeff, root@10.0.0.1 é {CARD}"), *EDGE_CASE_ROWS]
    expected = [(1, "\ufeff🙂 <email>\ufeff, <email> é <card>"), *EDGE_CASE_ROWS]
    assert_same_rows(
        collect_sorted_rows(redact(make_documents_df(spark, rows))), expected
    )


def test_handles_column_name_collisions_and_empty_input(spark):
    result_df = find_personal_data(
        make_documents_df(spark, [(1, "")]).withColumns(
            {"SPANS": F.lit(1), "kind": F.lit(2)}
        )
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "kind",
        "spans",
    ] and result_df.collect() == [(1, "", 2, [])]
    assert find_personal_data(make_documents_df(spark, [])).count() == 0


def test_report_matches_brute_force_without_python_udfs_or_shuffle(spark, medium_data):
    report_df = personal_data_report(spark, medium_data)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(report_df))
    expected = brute_force(
        read_parquet_rows(medium_data, "documents", "doc_id", "text")
    )
    assert_same_rows(collect_sorted_rows(report_df.drop("spans")), expected)
