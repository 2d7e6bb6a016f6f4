"""Find the licence notices in documents with a trained paragraph classifier.

A sparse logistic regression over words and word pairs gives every paragraph a licence family or
the class `unknown`. A predicted family is then confirmed by comparing the paragraph with that
family's notices. The fitted model is a few hundred weights, which are compiled into built-in
functions: scanning is one pass inside the JVM, without a shuffle, a join or Python.
"""

import random
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.llm.columns import let, text_or_empty, with_fields
from waypost.llm.licence_notices import HARD_NEGATIVES, NOTICES
from waypost.llm.logistic import SparseIndicators, fit_lasso, softmax
from waypost.llm.samples import bounded_sample

UNKNOWN = "unknown"

# A line feed ends a paragraph unless the line stops in mid-sentence, after a letter, a digit or a comma.
_PARAGRAPH_END_PATTERN = r"\n(?<![\p{L}\p{N},]\r?\n)"
_NOTICE_PREFILTER_PATTERN = r"(?i)licen[sc]|copyright|rights reserved|public domain|permission|redistribut|proprietary"
_MAX_EXAMPLE_LENGTH = 2_000
_VARIANTS_PER_TEXT = 24
_L1_PENALTY = 1e-4
_HOLDOUT_INTERVAL = 4


@dataclass(frozen=True)
class LicenceModel:
    """Calibrated weights, one per class, for each n-gram that matters. The first class is `unknown`."""

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    notices: Mapping[str, Sequence[str]]


def train_licence_model(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    max_paragraphs: int = 2_000,
    seed: int = 0,
) -> LicenceModel:
    """Fit the classifier to `notices`, which maps each family to its wordings, against the prose of `docs`.

    The families are learnt from shortened and embedded variants of their notices. The class `unknown`
    is learnt from look-alike sentences and from at most `max_paragraphs` paragraphs of the corpus
    that have no legal vocabulary. A quarter of the examples is held out to calibrate the probabilities.
    """
    classes = [UNKNOWN, *notices]
    wordings = [HARD_NEGATIVES, *notices.values()]
    examples = list(
        _generate_examples(
            wordings,
            _sample_background_paragraphs(docs, max_paragraphs, seed),
            random.Random(seed),
        )
    )
    grams = sorted(
        {
            gram
            for texts in wordings
            for text in texts
            for gram in _extract_ngrams(_words(text))
        }
    )
    held_out = examples[::_HOLDOUT_INTERVAL]
    del examples[::_HOLDOUT_INTERVAL]

    features, labels = _featurize(examples, grams)
    weights, intercepts = fit_lasso(features, np.eye(len(classes))[labels], _L1_PENALTY)
    features, labels = _featurize(held_out, grams)
    scale, unknown_bias = _calibrate(features @ weights + intercepts, labels)
    weights, intercepts = (
        scale * weights,
        scale * intercepts + unknown_bias * np.eye(len(classes))[0],
    )
    chosen = {gram: row.tolist() for gram, row in zip(grams, weights) if row.any()}
    return LicenceModel(classes, intercepts.tolist(), chosen, notices)


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Add the licences that each document names.

    - `findings`: each paragraph whose likeliest class is a family with at least `min_probability`.
      It has its number among the document's non-blank paragraphs, the `family`, the `probability`,
      the `similarity` (the largest share of one of the family's notices that it contains, in word
      pairs) and whether that reaches `min_similarity`, which makes it `confirmed`.
    - `licences`: the confirmed families, sorted.
    - `licence`: the likeliest confirmed family, the first by name on a tie, or else `unknown`.

    Null and empty texts have no findings. `doc_id` is not read, and repeated rows each get their result.
    """
    families = F.lit(model.classes)

    def examine(paragraph: Column, number: Column) -> Column:
        def report(grams: Column, probabilities: Column) -> Column:
            probability = F.array_max(probabilities)
            best = F.array_position(probabilities, probability).cast("int") - 1
            finding = let(
                _notice_similarity(grams, best, model),
                lambda similarity: F.struct(
                    number.alias("paragraph"),
                    families[best].alias("family"),
                    probability.alias("probability"),
                    similarity.alias("similarity"),
                    (similarity >= min_similarity).alias("confirmed"),
                ),
            )
            return F.when((best > 0) & (probability >= min_probability), finding)

        return let(
            paragraph_ngrams(paragraph),
            lambda grams: let(
                _predict_probabilities(grams, model),
                lambda probabilities: report(grams, probabilities),
            ),
        )

    def summarize(findings: Column) -> Column:
        confirmed = F.filter(findings, lambda finding: finding["confirmed"])
        ranked = F.transform(
            confirmed,
            lambda found: F.struct(
                -found["probability"], found["family"].alias("family")
            ),
        )
        licence = F.coalesce(F.array_min(ranked)["family"], F.lit(UNKNOWN))
        return F.struct(
            licence, F.array_sort(F.array_distinct(confirmed["family"])), findings
        )

    findings = F.array_compact(F.transform(_split_paragraphs(text_or_empty()), examine))
    return with_fields(
        docs, let(findings, summarize), ["licence", "licences", "findings"]
    )


def paragraph_ngrams(paragraph: Column) -> Column:
    """The lower-cased words of a paragraph and its pairs of adjacent words, with both spellings of licence as one."""

    def with_pairs(words: Column) -> Column:
        pairs = F.transform(
            words,
            lambda word, index: F.concat(word, F.lit(" "), F.get(words, index + 1)),
        )
        return F.concat(words, F.array_compact(pairs))

    spelled = F.replace(F.lower(paragraph), F.lit("licence"), F.lit("license"))
    return let(F.regexp_extract_all(spelled, F.lit(r"[\p{L}\p{N}]+"), 0), with_pairs)


def _split_paragraphs(text: Column) -> Column:
    return F.filter(
        F.split(text, _PARAGRAPH_END_PATTERN), lambda paragraph: paragraph.rlike(r"\S")
    )


def _predict_probabilities(grams: Column, model: LicenceModel) -> Column:
    """The softmax over the intercepts plus the weights of the distinct n-grams."""

    def doubles(values: Sequence[float]) -> str:
        return f"array({', '.join(f'{value!r}D' for value in values)})"

    logits = F.expr(doubles(model.intercepts))
    if model.weights:
        table = F.expr(
            "map("
            + ", ".join(
                f"'{gram}', {doubles(row)}" for gram, row in model.weights.items()
            )
            + ")"
        )
        weighted = F.array_distinct(
            F.filter(grams, lambda gram: gram.isin(*model.weights))
        )
        logits = F.aggregate(
            weighted,
            logits,
            lambda sums, gram: F.zip_with(sums, table[gram], lambda a, b: a + b),
        )

    def normalize(odds: Column) -> Column:
        total = F.aggregate(odds, F.lit(0.0), lambda a, b: a + b)
        return let(total, lambda bound: F.transform(odds, lambda value: value / bound))

    def exponentiate(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda top: F.transform(values, lambda value: F.exp(value - top)),
        )

    return let(let(logits, exponentiate), normalize)


def _notice_similarity(
    grams: Column, class_number: Column, model: LicenceModel
) -> Column:
    """The largest share of the word pairs of one of a family's notices that are among `grams`."""

    def template(notice: str) -> str:
        words = _words(notice)
        return (
            "array("
            + ", ".join(
                f"'{gram}'"
                for gram in sorted(set(map(" ".join, pairwise(words)))) or words
            )
            + ")"
        )

    by_family = (
        f"array({', '.join(map(template, texts))})" for texts in model.notices.values()
    )
    templates = F.get(F.expr(f"array({', '.join(by_family)})"), class_number - 1)
    return F.array_max(
        F.transform(
            templates,
            lambda pairs: F.size(F.array_intersect(pairs, grams)) / F.size(pairs),
        )
    )


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))


def _extract_ngrams(words: Sequence[str]) -> set[str]:
    """The same n-grams as `paragraph_ngrams`, for training examples."""
    return {*words, *map(" ".join, pairwise(words))}


def _sample_background_paragraphs(
    docs: DataFrame, count: int, seed: int
) -> list[list[str]]:
    """The words of one ordinary paragraph from each of at most `count` documents, chosen by hash."""
    sample = bounded_sample(
        docs.select(text_or_empty().alias("text")), "text", count, seed
    )
    ordinary = F.filter(
        _split_paragraphs(F.col("text")),
        lambda paragraph: (F.length(paragraph) <= _MAX_EXAMPLE_LENGTH)
        & ~paragraph.rlike(_NOTICE_PREFILTER_PATTERN),
    )
    chosen = sample.select(F.get(ordinary, 0).alias("paragraph")).collect()
    return [
        _words(paragraph)
        for paragraph in sorted({row.paragraph for row in chosen} - {None})
    ]


def _generate_examples(
    wordings: Sequence[Sequence[str]],
    background: list[list[str]],
    chance: random.Random,
) -> Iterator[tuple[list[str], int]]:
    """Labelled word lists: wordings with a few words left out, half of them amid prose, and plain prose."""
    for label, texts in enumerate(wordings):
        for text, _ in product(texts, range(_VARIANTS_PER_TEXT)):
            words = [word for word in _words(text) if chance.random() > 0.05]
            prose = (
                chance.choice(background)
                if background and chance.random() < 0.5
                else []
            )
            cut = chance.randint(0, len(prose))
            yield prose[:cut] + words + prose[cut:], label
    yield from ((words, 0) for words in background)


def _featurize(
    examples: Sequence[tuple[list[str], int]], grams: Sequence[str]
) -> tuple[SparseIndicators, np.ndarray]:
    column_of = {gram: column for column, gram in enumerate(grams)}
    cells = [
        (row, column_of[gram])
        for row, (words, _) in enumerate(examples)
        for gram in sorted(_extract_ngrams(words) & column_of.keys())
    ]
    labels = np.array([label for _, label in examples])
    return SparseIndicators(*np.array(cells).T, (len(examples), len(grams))), labels


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """The factor on all logits and the addend on that of `unknown` with the least log loss on held-out rows."""
    is_unknown = np.eye(logits.shape[1])[0]

    def loss(choice: tuple[float, float]) -> float:
        probabilities = softmax(choice[0] * logits + choice[1] * is_unknown)
        return -np.log(probabilities[np.arange(len(labels)), labels] + 1e-12).mean()

    return min(product(np.geomspace(0.5, 2, 13), np.linspace(-3, 3, 13)), key=loss)
