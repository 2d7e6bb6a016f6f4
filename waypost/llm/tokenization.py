"""Encode and decode texts with a SentencePiece model, using the `tokenizers` library.

The model is rebuilt once and broadcast, so executors do not need access to the model file.
Tasks encode whole batches on `threads` threads, which defaults to `spark.task.cpus` with a minimum of two.
There is no shuffle, `doc_id` is not read, and duplicate rows are preserved.
"""

from collections.abc import Callable, Sequence
from dataclasses import astuple
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from waypost.llm.batches import annotate
from waypost.llm.piece_codec import PieceCodec
from waypost.llm.piece_model import PieceTokenizer

_BATCH_SIZE = 2**19


def encode(
    docs: DataFrame,
    model: PieceTokenizer,
    verify: bool = False,
    threads: int | None = None,
) -> DataFrame:
    """Tokenize each text in full, adding `token_ids` and `n_tokens`. Null or empty text has no tokens.

    With `verify`, two more columns report whether the `sentencepiece` library produces the same
    normalized text and the same ids for every word (`parity`), and whether the ids decode to exactly
    the original text (`round_trip`). `round_trip` is false when the model's normalization is lossy,
    for example when the text contains the whitespace marker U+2581 itself.
    """

    def encode_batch(codec: PieceCodec, batch: pa.RecordBatch) -> list[pa.Array]:
        texts = _texts(batch)
        token_ids, parity = codec.encode(texts)
        columns = [token_ids, token_ids.value_lengths().cast(pa.int64())]
        if verify:
            round_trip = [
                text == decoded for text, decoded in zip(texts, codec.decode(token_ids))
            ]
            columns += [parity, pa.array(round_trip, pa.bool_())]
        return columns

    added_schema = "token_ids array<int>, n_tokens bigint" + (
        ", parity boolean, round_trip boolean" if verify else ""
    )
    return _annotate_with_codec(
        docs, model, threads, encode_batch, added_schema, "text", verify
    )


def decode(
    df: DataFrame, model: PieceTokenizer, threads: int | None = None
) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column, in the model's normalized form.

    A null list decodes to an empty string. Control pieces, null ids and out-of-vocabulary ids are
    skipped, and byte pieces that are not valid UTF-8 decode to U+FFFD.
    """

    def decode_batch(codec: PieceCodec, batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(codec.decode(batch["token_ids"]), pa.string())]

    return _annotate_with_codec(
        df, model, threads, decode_batch, "decoded string", "token_ids"
    )


def verify_parity(
    encoded_df: DataFrame, model: PieceTokenizer, threads: int | None = None
) -> DataFrame:
    """Add a `parity` column indicating whether the `sentencepiece` library also encodes `text` as `token_ids`."""

    def verify_batch(codec: PieceCodec, batch: pa.RecordBatch) -> list[pa.Array]:
        return [codec.parity(_texts(batch), batch["token_ids"])]

    return _annotate_with_codec(
        encoded_df, model, threads, verify_batch, "parity boolean", "text"
    )


def _annotate_with_codec(
    df: DataFrame,
    model: PieceTokenizer,
    threads: int | None,
    annotator: Callable[[PieceCodec, pa.RecordBatch], Sequence[pa.Array]],
    added_schema: str,
    size_column: str,
    verify: bool = False,
) -> DataFrame:
    spark = df.sparkSession
    broadcast_model = spark.sparkContext.broadcast(astuple(model))
    threads = threads or max(int(spark.conf.get("spark.task.cpus", "1")), 2)

    def create_annotator() -> Callable[[pa.RecordBatch], Sequence[pa.Array]]:
        return partial(
            annotator,
            PieceCodec(PieceTokenizer(*broadcast_model.value), threads, verify),
        )

    return annotate(df, added_schema, create_annotator, size_column, _BATCH_SIZE)


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [
        (text or b"").decode(errors="replace")
        for text in batch["text"].cast(pa.large_binary()).to_pylist()
    ]
