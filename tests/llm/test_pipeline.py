import pyarrow as pa
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from waypost.llm.piece_model import PieceTokenizer

EXTRA_COLUMNS = ["score", "n_lines", "shard", "digest", "spans", "document"]


def write_input_tables(data_dir, rows, labels, benchmark_items):
    def write_parquet(name, table_rows, **column_types):
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in table_rows],
            pa.schema(column_types),
        )
        pq.write_table(table, data_dir / f"{name}.parquet")

    docs = [
        (doc_id, text, None if text is None else len(text), *EXTRA_COLUMNS)
        for doc_id, text in rows
    ]
    extra_types = dict.fromkeys(EXTRA_COLUMNS, pa.string())
    write_parquet(
        "documents",
        docs,
        doc_id=pa.int64(),
        text=pa.string(),
        n_chars=pa.int64(),
        **extra_types,
    )
    write_parquet("labels", labels, doc_id=pa.int64(), quality=pa.int32())
    write_parquet("benchmark", benchmark_items, item_id=pa.int64(), text=pa.string())
    return str(data_dir)


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean_docs = {doc_id: generate_text(doc_id, 60) for doc_id in range(40)} | {
        40: generate_text(40, 50_000)
    }
    low_quality_docs = {
        100 + i: generate_text(100 + i, 60).replace(" ", "#$% ") for i in range(40)
    }
    benchmark_text = generate_text(999, 20)
    rows = [
        (doc_id, text + "\nAccept cookies" * (doc_id < 12))
        for doc_id, text in clean_docs.items()
    ]
    rows += [
        *low_quality_docs.items(),
        (200, clean_docs[20]),
        (201, clean_docs[21] + " more"),
        (202, f"{generate_text(202, 40)} {benchmark_text}"),
    ]
    rows += [(300 + i, generate_text(300, 60)) for i in range(10)]
    labels = [
        (doc_id, int(doc_id in clean_docs))
        for doc_id in [*clean_docs, *low_quality_docs]
    ]
    result_df = corpus_pipeline.run(
        spark, write_input_tables(tmp_path, rows, labels, [(1, benchmark_text)])
    )

    assert result_df.columns == [
        "doc_id",
        "text",
        "n_chars",
        *EXTRA_COLUMNS,
        "token_ids",
        "n_tokens",
    ]
    processor = SentencePieceProcessor(model_proto=PieceTokenizer.load().serialized)
    expected = [
        (doc_id, text, len(text), *EXTRA_COLUMNS, processor.encode(text))
        for doc_id, text in clean_docs.items()
    ]
    assert sorted(result_df.drop("n_tokens").collect()) == expected


def test_keeps_edge_case_rows_and_removes_duplicates(spark, tmp_path):
    actual = corpus_pipeline.run(
        spark, write_input_tables(tmp_path, EDGE_CASE_ROWS, [], [(None, None)])
    ).collect()
    assert len(actual) == len(set(EDGE_CASE_ROWS)) and {
        (row.doc_id, row.text) for row in actual
    } == set(EDGE_CASE_ROWS)


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_tables(tmp_path, [], [], [])).count()
        == 0
    )
