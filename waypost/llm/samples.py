"""Training samples of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int) -> DataFrame:
    """Sample at most `max_rows` distinct rows by hashing the `key` column, independently of partitioning.

    Rows are counted and pre-filtered before the shuffle, so only about `2 * max_rows` are shuffled.
    """
    hash_bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(max(df.count(), 1)))
    return (
        df.filter(hash_bucket < 2 * max_rows)
        .distinct()
        .orderBy(hash_bucket, *df.columns)
        .limit(max_rows)
    )
