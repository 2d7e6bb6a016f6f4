"""Turn raw documents into token ids for training: filter, clean, deduplicate, decontaminate and encode.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Every stage
except the last preserves its input columns and keeps `n_chars` up to date. See each stage's operator
for how it handles empty tables, nulls, duplicate rows and extra columns.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.llm.decontamination import decontaminate
from waypost.llm.jaccard import drop_near_duplicates
from waypost.llm.lines import drop_frequent_lines
from waypost.llm.piece_model import PieceTokenizer
from waypost.llm.quality import filter_by_quality_score, train_quality_rules
from waypost.llm.tables import read_table, read_training_labels
from waypost.llm.tokenization import encode
from waypost.session import build_session
from waypost.storage.scratch import IterationCheckpointer, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with quality rules trained on the `labels` table. Keep all documents if there are no labels."""
    return filter_by_quality_score(
        docs, train_quality_rules(docs, read_training_labels(spark, sf_dir))
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and drop documents that become blank as a result."""
    metadata = F.struct("*").withField("text", F.lit("")).alias("document")
    stripped_df = drop_frequent_lines(docs.select("doc_id", "text", metadata))
    stripped_df = stripped_df.filter(
        (F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")
    )
    restored_df = stripped_df.select(
        F.col("document").withField("text", F.col("text")).alias("document")
    )
    return _update_char_counts(restored_df.select("document.*"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by the `benchmark` table, and remove matching spans from the rest."""
    return _update_char_counts(
        decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids` and `n_tokens` using the SentencePiece model in `TOKENIZER_DIR`."""
    return encode(docs, PieceTokenizer.load())


STAGES = [
    ("quality_filter", filter_by_quality),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_per_group),
    ("decontamination", remove_benchmark_text),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer(spark, "corpus")
    for _, stage in STAGES:
        with scratch_scope():
            docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
