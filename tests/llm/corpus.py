"""Small test corpora and helpers. All text defined here is synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.compare import assert_same_rows, collect_sorted_rows

DOCUMENT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])

# Null, empty and whitespace-only text, unusual characters, a null id and a duplicate row.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n \x0b"),
    (
        9004,
        "\x00nul\x00 \ufeffmark 𝔘𝔫𝔦 👩\u200d👩\u200d👧 İstanbul ÉCOLE école\u00a0glued\u2028line",
    ),
    (None, "a row without an id"),
    (9005, "a repeated row"),
    (9005, "a repeated row"),
    (-(2**63), "the lowest id"),
]


def make_df(spark, rows, schema):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_documents_df(spark, rows):
    return make_df(spark, rows, DOCUMENT_SCHEMA)


def generate_text(seed, num_words, vocab_size=5_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def read_parquet_rows(data_dir, table, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_matches_sql(df, sql, data_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(sql).arrow())
    actual = df.toArrow()
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
