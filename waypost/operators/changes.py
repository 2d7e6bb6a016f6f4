"""Detect changes between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def label_changes(
    current_df: DataFrame,
    previous_df: DataFrame,
    key: str,
    compare_columns: Sequence[str],
) -> DataFrame:
    """Add `change` to `current_df`: 'inserted' for a new key, 'updated' if `compare_columns` differ, else 'unchanged'."""
    values_sql = f"struct({', '.join(compare_columns)})"
    change_sql = f"CASE WHEN earlier IS NULL THEN 'inserted' WHEN earlier = {values_sql} THEN 'unchanged' ELSE 'updated' END"
    joined_df = current_df.join(
        previous_df.selectExpr(key, f"{values_sql} AS earlier"), key, "left"
    )
    return joined_df.selectExpr(*current_df.columns, f"{change_sql} AS change")
