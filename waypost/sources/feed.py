"""Batch and streaming access to the event feed."""

import itertools
import math

from pyspark.sql import DataFrame, SparkSession

from waypost.sources.events import FEED_SCHEMA, flatten, read_nested_feed
from waypost.storage.scratch import new_scratch_path


def split_by_arrival(feed: DataFrame, batches: int) -> list[DataFrame]:
    """Split feed records by arrival time into consecutive batches of roughly equal size."""
    arrival_sql = "unix_micros(arrived_at)"
    quantiles = [
        f"coalesce(percentile_approx({arrival_sql}, {index / batches}), 0)"
        for index in range(1, batches)
    ]
    bounds = feed.selectExpr(*quantiles).first() if quantiles else []
    bound_predicates = [
        "true",
        *[f"{arrival_sql} > {bound}" for bound in bounds],
        "false",
    ]
    return [
        feed.filter(f"{start} AND NOT {end}")
        for start, end in itertools.pairwise(bound_predicates)
    ]


def read_feed_stream(
    spark: SparkSession, landing_path: str, files_per_batch: int
) -> DataFrame:
    """Stream flattened feed records from the Parquet files in a landing directory, oldest files first."""
    reader = spark.readStream.schema(FEED_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return flatten(reader.parquet(landing_path))


def replay_feed(nested_feed: DataFrame, batches: int = 3) -> DataFrame:
    """Replay a stored feed as a stream by writing it to files in arrival order and reading them in micro-batches."""
    spark = nested_feed.sparkSession
    landing_path = new_scratch_path(spark, "landing")
    for batch in split_by_arrival(nested_feed, batches):
        batch.write.parquet(landing_path, mode="append")
    file_count = len(read_nested_feed(spark, landing_path).inputFiles())
    return read_feed_stream(spark, landing_path, math.ceil(file_count / batches))
