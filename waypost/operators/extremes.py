"""Select the minimum, maximum or top N rows per key.

All three reduce map-side before the shuffle, so even a hot key shuffles only a few rows
per task. Columns are compared left to right, with nulls sorting lowest.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def min_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the lexicographic minimum of `columns` for each key. Null keys form one group."""
    return _aggregate_extreme("min", df, keys, columns)


def max_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the lexicographic maximum of `columns` for each key. Null keys form one group."""
    return _aggregate_extreme("max", df, keys, columns)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the first `n` rows per key by the SQL ordering `order_by`, with a 1-based `rank` column."""
    rank = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return df.withColumn("rank", rank).filter(f"rank <= {n}")


def mode_per_key(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the most frequent value of `column` per key, with its count in `votes`. Ties go to the lowest value."""
    negated_counts = df.groupBy(*keys, column).agg(F.expr("-count(*) AS shortfall"))
    return min_per_key(negated_counts, keys, ["shortfall", column]).selectExpr(
        *keys, column, "-shortfall AS votes"
    )


def _aggregate_extreme(
    agg_func: str, df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    agg_expr = F.expr(f"{agg_func}(struct({', '.join(columns)})) AS chosen")
    return df.groupBy(*keys).agg(agg_expr).selectExpr(*keys, "chosen.*")
