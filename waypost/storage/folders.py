"""Read and write helpers for Parquet directories that downstream consumers read directly."""

import datetime as dt
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waypost.storage import files
from waypost.storage.scratch import new_scratch_path

TARGET_FILE_BYTES = 128 * 2**20

# Directory name that Spark uses for null partition values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_ID_BUCKETS = 1_024
_MAX_ID_RANGES = 32
_MAX_LAYOUT_ATTEMPTS = 4


def rebalance_for_write(
    df: DataFrame, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()
) -> DataFrame:
    """Rebalance `df` for evenly sized output files by coalescing small partitions and splitting large ones.

    `sort_by` sorts the rows within each file, which enables data skipping on Parquet statistics.
    """
    rebalanced_df = df.hint("rebalance", *partition_by)
    return (
        rebalanced_df.sortWithinPartitions(*partition_by, *sort_by)
        if sort_by
        else rebalanced_df
    )


def read_existing(
    spark: SparkSession, schema: str, paths: Sequence[str], **options: str
) -> DataFrame:
    """Read the columns in `schema` from the paths that exist.

    If none exist, return a DataFrame that the optimiser knows is empty.
    """
    existing_paths = [path for path in paths if files.exists(spark, path)]
    if not existing_paths:
        return spark.sql(
            f"SELECT inline(cast(NULL AS array<struct<{schema}>>)) WHERE false"
        )
    return (
        spark.read.schema(schema)
        .options(**options)
        .parquet(*existing_paths)
        .selectExpr(*StructType.fromDDL(schema).names)
    )


def build_id_range_filter(
    column: str, ranges_df: DataFrame, extent: tuple[int, int] | None = None
) -> Column:
    """Build a pushdown predicate that matches nulls and a superset of the ids in `ranges_df`.

    The two columns of `ranges_df` are inclusive lower and upper bounds. The predicate is a few ranges
    that exclude the widest gaps, which enables data skipping on Parquet statistics in sorted files.
    Narrow gaps are not excluded: they would skip little data, and each extra range adds per-row cost.
    `extent` is the minimum and maximum lower bound. Passing it avoids a scan of `ranges_df`.
    """
    ranges_df = ranges_df.toDF("low", "high").dropna()
    min_start, max_start = (
        extent
        or ranges_df.selectExpr(
            "coalesce(min(low), 0)", "coalesce(max(low), 0)"
        ).first()
    )
    bucket_width = (max_start - min_start) // _ID_BUCKETS + 1
    buckets = ranges_df.groupBy(F.expr(f"low DIV {bucket_width}L"))
    gaps, max_end = [], min_start
    for _, low, high in sorted(buckets.agg(F.min("low"), F.max("high")).collect()):
        if low > max_end + bucket_width:
            gaps.append((max_end, low))
        max_end = max(max_end, high)
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_ID_RANGES - 1]
    )
    bounds = [min_start, *(bound for gap in widest_gaps for bound in gap), max_end]
    predicates = [
        f"{column} >= {low} AND {column} <= {high}"
        for low, high in zip(bounds[::2], bounds[1::2])
    ]
    return F.expr(" OR ".join([f"{column} IS NULL", *predicates]))


def distinct_dates(df: DataFrame) -> list[dt.date | None]:
    """Collect the distinct values of `date`. Dates have low cardinality, so they fit on the driver."""
    return [row.date for row in df.select("date").distinct().collect()]


def read_like(df: DataFrame, path: str) -> DataFrame:
    """Read a directory using the schema and column order of `df`, even if it has no data files."""
    return df.sparkSession.read.schema(df.schema).parquet(path).selectExpr(*df.columns)


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the entire directory with `df` and return a DataFrame over the written data."""
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", list(partition_by) or None
    )
    return read_like(df, path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
    writer = rebalance_for_write(df, partition_by).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, "overwrite", list(partition_by))


def overwrite_balanced(
    df: DataFrame,
    path: str,
    file_count: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Like `overwrite`, but write `file_count` evenly sized files, or more if they would exceed `target_bytes`.

    If neither is set, Spark's advisory partition size applies. Otherwise the data is staged and then
    repartitioned by its measured size, so the file count never limits upstream parallelism.
    """
    if file_count is None and target_bytes is None:
        return overwrite(rebalance_for_write(df), path)
    if any(value is not None and value < 1 for value in (file_count, target_bytes)):
        raise ValueError("The file count and the target size must be positive.")
    spark, min_files, target_bytes = (
        df.sparkSession,
        file_count or 1,
        target_bytes or TARGET_FILE_BYTES,
    )
    staging_path = new_scratch_path(spark, "unpublished")
    staged_df = overwrite(rebalance_for_write(df), staging_path)
    file_sizes = files.list_data_file_sizes(spark, staging_path)
    row_count = staged_df.count()
    # Repartitioning changes the compression ratio, so recheck the file sizes after each write.
    for _ in range(_MAX_LAYOUT_ATTEMPTS):
        num_files = max(
            min_files, min(math.ceil(sum(file_sizes) / target_bytes), row_count)
        )
        written_df = overwrite(staged_df.repartition(num_files), path)
        file_sizes = files.list_data_file_sizes(spark, path)
        if max(file_sizes) <= 2 * target_bytes and (
            num_files == min_files or 4 * sum(file_sizes) >= num_files * target_bytes
        ):
            break
    return written_df


@dataclass(frozen=True)
class DatePartitionedLog:
    """An append log partitioned by `date`, so that later batches read only the partitions they need."""

    spark: SparkSession
    path: str
    schema: str

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch. Writing the same batch again is idempotent."""
        overwrite_partitions(
            df.withColumn("batch", F.lit(batch_id)), self.path, ["date", "batch"]
        )

    def read(self, dates: Sequence[dt.date | None]) -> DataFrame:
        """Read the given date partitions, with each row's batch id in the `batch` column."""
        paths = [f"{self.path}/date={date or NULL_PARTITION}" for date in dates]
        return read_existing(
            self.spark, f"{self.schema}, batch bigint", paths, basePath=self.path
        )
