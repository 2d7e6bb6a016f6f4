"""Score document quality with a rule ensemble trained on the text statistics of labelled documents.

The statistics and the fitted rules are both column expressions, so scoring is a single pass in the JVM,
with no shuffle or Python UDFs. They depend only on the text and use no language-specific word lists.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.llm.columns import let, text_or_empty, with_fields
from waypost.llm.rule_ensemble import RuleEnsemble
from waypost.llm.samples import bounded_sample


def text_statistics(text: Column) -> Column:
    """Return a struct of statistics over a full, non-null text. Ratios with a zero denominator are 0."""

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / F.greatest(denominator, F.lit(1))

    def compute_statistics(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        remaining_chars = parts["marks"]
        length = parts["length"]

        def character_ratio(pattern: str) -> Column:
            return safe_divide(
                F.length(remaining_chars)
                - F.length(F.regexp_replace(remaining_chars, f"{pattern}+", "")),
                length,
            )

        def matching_ratio(items: Column, predicate) -> Column:
            return safe_divide(F.size(F.filter(items, predicate)), F.size(items))

        def distinct_ratio(items: Column) -> Column:
            return safe_divide(F.size(F.array_distinct(items)), F.size(items))

        bigram_hashes = F.transform(
            words, lambda word, index: F.xxhash64(word, F.get(words, index + 1))
        )
        statistics = {
            "words": F.size(words).cast("double"),
            "characters_per_word": safe_divide(length, F.size(words)),
            "words_per_line": safe_divide(F.size(words), F.size(lines)),
            "single_character_words": matching_ratio(
                words, lambda word: F.length(word) == 1
            ),
            "short_words": matching_ratio(
                words, lambda word: F.length(word).isin(2, 3)
            ),
            "distinct_words": distinct_ratio(words),
            "distinct_word_pairs": let(bigram_hashes, distinct_ratio),
            "distinct_lines": distinct_ratio(lines),
            "finished_lines": matching_ratio(
                lines, lambda line: F.right(line, F.lit(1)).isin(*'.!?"。')
            ),
            "capitals": character_ratio(r"\p{Lu}"),
            "digits": character_ratio(r"\p{N}"),
            "stops_and_commas": character_ratio("[.,;:。、，]"),
            "symbols": character_ratio(r"""[^\p{L}\p{N}.,;:。、，'"()-]"""),
        }
        return F.struct(*[value.alias(name) for name, value in statistics.items()])

    lines = F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\r")))
    parts = F.struct(
        F.array_remove(F.split(text, r"\s+"), "").alias("words"),
        F.array_remove(lines, "").alias("lines"),
        # Most characters are lowercase letters or whitespace, so strip them before counting the rarer classes.
        F.regexp_replace(text, r"[a-z\s\p{Ll}\p{Lo}\p{M}]+", "").alias("marks"),
        F.length(text).alias("length"),
    )
    return let(parts, compute_statistics)


def train_quality_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, seed: int = 0
) -> RuleEnsemble:
    """Fit a rule ensemble on the documents labelled 0 or 1 in `labels` (doc_id, quality).

    At most `max_rows` labels are sampled by id hash, and only their documents' statistics are collected
    to the driver. Null ids, null labels and other label values are ignored. Labels and documents are
    deduplicated, and a document with conflicting labels contributes one example per label.
    """
    valid_labels = labels.select("doc_id", F.col("quality").cast("int")).filter(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = F.broadcast(
        bounded_sample(matched_labels, "doc_id", max_rows, seed)
    )
    examples = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    features_df = examples.select(
        "doc_id", "quality", F.inline(F.array(text_statistics(text_or_empty())))
    ).distinct()
    table = (
        features_df.orderBy(F.xxhash64(*features_df.columns))
        .limit(max_rows)
        .drop("doc_id")
        .toArrow()
    )
    features = {
        name: table[name].to_numpy() for name in table.column_names if name != "quality"
    }
    return RuleEnsemble.fit(
        features, table["quality"].to_numpy().astype(np.int64), seed=seed
    )


def quality_score(model: RuleEnsemble) -> Column:
    """Return the predicted probability of label 1 for the `text` column. Nulls are scored as empty strings."""
    return let(text_statistics(text_or_empty()), model.probability)


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.3
) -> DataFrame:
    """Add a `score` column and a `predicted` column that is 1 if the score is at least `threshold`, else 0.

    Every row is scored on its text alone, including null texts, empty texts and duplicate rows.
    """
    prediction = let(
        quality_score(model),
        lambda score: F.struct(score, (score >= threshold).cast("int")),
    )
    return with_fields(docs, prediction, ["score", "predicted"])


def filter_by_quality_score(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.3
) -> DataFrame:
    """Return the documents that score at least `threshold`, with their columns unchanged."""
    return docs.filter(quality_score(model) >= threshold)
