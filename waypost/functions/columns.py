"""Helpers for aliasing and composing columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aliased_exprs(**expressions: str) -> list[Column]:
    """Convert `name="SQL expression"` pairs to aliased columns for `agg` and `select`."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def suffix_columns(
    df: DataFrame, suffix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Append `_<suffix>` to every column name not in `exclude`, to avoid ambiguity in a self-join."""
    return df.toDF(
        *[name if name in exclude else f"{name}_{suffix}" for name in df.columns]
    )


def evaluate_once(value: Column) -> Column:
    """Wrap a costly expression in `explode` so the optimiser cannot inline it into later filters, joins and lambdas."""
    return F.explode(F.array(value))
