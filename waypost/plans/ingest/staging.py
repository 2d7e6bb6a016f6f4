"""Stage events, or a random sample of them, in the layout that the mart jobs read."""

from pyspark.sql import DataFrame, SparkSession

from waypost.dataset import Dataset
from waypost.sources.events import read_nested_events
from waypost.storage.folders import rebalance_for_write
from waypost.storage.scratch import new_scratch_path

SAMPLE_FRACTION = 0.05


def stage_events(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int | None = None,
) -> DataFrame:
    """Sample each event with probability `fraction` and write to a new directory partitioned by event_type.

    Returns the staged events, read back from the target. Fails if the target already exists.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    sample = read_nested_events(spark, source_path).sample(
        fraction=float(fraction), seed=seed
    )
    rebalance_for_write(sample, ["event_type"], ["date"]).write.parquet(
        target_path, "errorifexists", "event_type"
    )
    return read_nested_events(spark, target_path)


def stage_event_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage a 5% random sample of the events in the data lake layout, for cheap test runs."""
    return stage_events(
        spark,
        Dataset(spark, data_dir).events_path,
        new_scratch_path(spark, "event-sample"),
    )


def stage_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all events in a directory partitioned by event type and read them back."""
    return stage_events(
        spark,
        Dataset(spark, data_dir).events_path,
        new_scratch_path(spark, "staged-events"),
        fraction=1,
    )
