"""Detect and redact personally identifiable information (PII) using only built-in Spark functions.

Regular expressions find candidate spans, validators such as the Luhn and mod-97 checksums check them,
and nearby context words raise or lower each score. Every row is processed independently,
with no shuffle and no Python UDFs.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.llm.columns import (
    let,
    replace_spans,
    prefix_scan,
    text_or_empty,
    with_fields,
)

_SPAN_FIELDS = ("kind", "start", "end", "score")
_CONTEXT_CHARACTERS = 40
_CONTEXT_BONUS = 0.35
_NEGATIVE_CONTEXT_PENALTY = 0.2
# Context words that suggest a number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = (
    "version",
    "order",
    "invoice",
    "serial",
    "isbn",
    "sku",
    "tracking",
    "dummy",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    `pattern` is a Java regex that must not match the empty string, and `confirm` validates each match.
    A valid match gets the base `score`, boosted if a `context` word is nearby. `trigger` is a prefilter
    regex: texts that do not contain it are skipped, so every match of `pattern` must contain it.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: Sequence[str]
    trigger: str = "[0-9]"


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string has a valid Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), weight_digit),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def passes_mod_97(iban: Column) -> Column:
    """Check whether an IBAN without spaces has valid check digits (ISO 7064, with A=10 through Z=35)."""

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    characters = F.split(F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4))), "")
    return (
        F.aggregate(
            F.transform(characters, lambda char: F.conv(char, 36, 10).cast("int")),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def _make_digit_validator(
    min_digits: int,
    max_digits: int,
    checksum: Callable[[Column], Column] = lambda _: F.lit(True),
):
    def validate(match: Column) -> Column:
        digits = F.regexp_replace(match, "[^0-9]+", "")
        return let(
            digits,
            lambda digits_col: F.when(
                F.length(digits_col).between(min_digits, max_digits),
                checksum(digits_col),
            ),
        )

    return validate


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_iban(match: Column) -> Column:
    iban = F.replace(match, F.lit(" "), F.lit(""))
    return F.length(iban).between(15, 34) & passes_mod_97(iban)


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


# The possessive quantifiers and lookbehinds in the first three patterns do not change what matches. They
# keep matching linear-time and prevent stack overflows on very long runs of letters or digits.
EMAIL = Recognizer(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    lambda _: F.lit(True),
    0.9,
    ("email", "e-mail", "mail", "contact", "correo", "courriel"),
    trigger="@",
)
IP = Recognizer(
    "ip",
    r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    _is_ipv4_address,
    0.75,
    ("ip", "address", "host", "client", "server", "login"),
)
CARD = Recognizer(
    "card",
    r"[0-9](?:[ -]?[0-9])++",
    _make_digit_validator(14, 19, passes_luhn),
    0.8,
    (
        "card",
        "credit",
        "debit",
        "visa",
        "mastercard",
        "amex",
        "karte",
        "carte",
        "tarjeta",
    ),
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "telephone",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
PHONE = Recognizer(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    _make_digit_validator(10, 15),
    0.75,
    _PHONE_CONTEXT_WORDS,
)
IBAN = Recognizer(
    "iban",
    r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    _is_iban,
    0.9,
    ("iban", "account", "bank", "konto", "compte", "cuenta"),
)
SSN = Recognizer(
    "ssn",
    r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
    _is_valid_ssn,
    0.4,
    ("ssn", "social security", "taxpayer"),
)
SIN = Recognizer(
    "sin",
    r"[0-9](?<![0-9][ -]?[0-9])[0-9]{2}[ -][0-9]{3}[ -][0-9]{3}(?![ -]?[0-9])",
    _make_digit_validator(9, 9, passes_luhn),
    0.3,
    ("social insurance", "assurance sociale"),
)
LOCAL_PHONE = Recognizer(
    "local_phone",
    r"(?<![0-9+(][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
    lambda match: match.rlike(r"^\(?[2-9]"),
    0.3,
    _PHONE_CONTEXT_WORDS,
)

# Valid matches from these four always meet the default `min_score`, even with the negative context penalty.
BASE_RECOGNIZERS = (EMAIL, IP, CARD, PHONE)
RECOGNIZERS = (*BASE_RECOGNIZERS, IBAN, SSN, SIN, LOCAL_PHONE)


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return the PII spans (kind, start, end, score) in a non-null text.

    Offsets are zero-based, end-exclusive and measured in code points. Each recognizer takes its leftmost,
    non-overlapping matches; substrings of a match that fails validation are not retried. Spans of different
    kinds may overlap. Results are sorted by start offset, then by the order of `recognizers`.
    """
    candidates_by_trigger = {}
    for recognizer_index, recognizer in enumerate(recognizers):
        candidates_by_trigger.setdefault(recognizer.trigger, []).append(
            _find_candidate_spans(text, recognizer, recognizer_index)
        )
    span_arrays = [
        F.when(text.rlike(trigger), _concat_non_null(candidates))
        for trigger, candidates in candidates_by_trigger.items()
    ]
    accepted_spans = F.sort_array(
        F.filter(_concat_non_null(span_arrays), lambda span: span["score"] >= min_score)
    )
    return F.transform(
        accepted_spans,
        lambda span: F.struct(*[span[name].alias(name) for name in _SPAN_FIELDS]),
    )


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a `spans` column with each document's PII spans (see `find_pii_spans`).

    Null and empty texts have no spans. `doc_id` is not read, and duplicate rows are processed independently.
    """
    return with_fields(
        docs,
        F.struct(find_pii_spans(text_or_empty(), recognizers, min_score)),
        ["spans"],
    )


def redact(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as `<email>`. Nulls and texts without PII are unchanged."""

    def make_placeholder(span: Column) -> Column:
        return F.concat(F.lit("<"), span["kind"], F.lit(">"))

    spans = find_pii_spans(text_or_empty(), recognizers, min_score)
    return docs.withColumn(
        "text",
        let(
            spans,
            lambda spans_col: replace_spans(F.col("text"), spans_col, make_placeholder),
        ),
    )


def _concat_non_null(arrays: Sequence[Column]) -> Column:
    return F.flatten(F.array_compact(F.array(*arrays)))


def _find_candidate_spans(
    text: Column, recognizer: Recognizer, recognizer_index: int
) -> Column:
    """Return one span per regex match, or null if there are none. Matches that fail validation get a null score.

    Spark returns matches without offsets, so offsets are computed as a prefix sum of match and gap lengths.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(match: Column, index: Column, end_offsets: Column) -> Column:
            score = _score_in_context(recognizer, gaps[index], gaps[index + 1])
            return F.struct(
                (end_offsets[index + 1] - F.length(match)).alias("start"),
                F.lit(recognizer_index).alias("recognizer"),
                end_offsets[index + 1].alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                F.when(recognizer.confirm(match), score).alias("score"),
            )

        segment_lengths = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return let(
            prefix_scan(segment_lengths, operator.add),
            lambda end_offsets: F.transform(
                matches, lambda match, index: build_span(match, index, end_offsets)
            ),
        )

    def build_spans_if_matched(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            let(
                F.split(text, recognizer.pattern),
                lambda gaps: build_spans(matches, gaps),
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_spans_if_matched
    )


def _score_in_context(
    recognizer: Recognizer, text_before: Column, text_after: Column
) -> Column:
    window_size = F.lit(_CONTEXT_CHARACTERS)

    def adjust_score(context: Column) -> Column:
        def contains_any(words: Sequence[str]) -> Column:
            alternatives = "|".join(rf"\Q{word}\E" for word in words) or "(?!)"
            return context.rlike(
                rf"(?iu)(?<!\p{{L}})(?:{alternatives})(?!\p{{L}})"
            ).cast("int")

        adjustment = _CONTEXT_BONUS * contains_any(
            recognizer.context
        ) - _NEGATIVE_CONTEXT_PENALTY * contains_any(_NEGATIVE_CONTEXT_WORDS)
        return F.round(F.least(recognizer.score + adjustment, F.lit(1.0)), 2)

    return let(
        F.concat_ws(
            " ", F.right(text_before, window_size), F.left(text_after, window_size)
        ),
        adjust_score,
    )
