"""Refresh all three marts in order, resuming an interrupted refresh from its checkpoint.

Progress is checkpointed as empty marker files in `<root>/_refreshes/<number>-<fingerprint>/`, one per completed
mart. The output directories cannot show progress, because a complete one may be left from an earlier refresh.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from waypost.dataset import Dataset
from waypost.plans.marts import friends, users, zones
from waypost.storage import files
from waypost.storage.folders import TARGET_FILE_BYTES
from waypost.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MartSpec:
    """A mart's name, output directory under the root, entity column, write job and default file count."""

    name: str
    folder: str
    subject: str
    write: Callable[..., DataFrame]
    file_count: int


MARTS = (
    MartSpec("users", users.FOLDER, "user_id", users.write_user_mart, 4),
    MartSpec("zones", zones.FOLDER, "zone_id", zones.write_zone_mart, 1),
    MartSpec("friends", friends.OUTPUT_DIR, "user_left", friends.write_friend_mart, 4),
)


def refresh(
    spark: SparkSession,
    events_path: str,
    cities_path: str,
    root: str,
    marts: Sequence[MartSpec] = MARTS,
) -> DataFrame:
    """Overwrite each mart's directory under `root` and return one summary row per mart.

    A failure aborts the remaining marts and leaves the completed ones intact. The next call skips completed
    marts unless the input files have changed, because all marts must reflect the same version of the input.
    """
    checkpoint_dir = _open_journal(
        spark, root, _fingerprint_inputs(spark, events_path, cities_path), marts[-1]
    )
    for mart in marts:
        marker_path = f"{checkpoint_dir}/{mart.name}"
        if files.exists(spark, marker_path):
            log.info("The %s mart is already finished", mart.name)
            continue
        log.info("Writing the %s mart", mart.name)
        mart.write(spark, events_path, cities_path, f"{root}/{mart.folder}")
        files.touch(spark, marker_path)
    return summarize_marts(spark, root, marts)


def summarize_marts(
    spark: SparkSession, root: str, marts: Sequence[MartSpec] = MARTS
) -> DataFrame:
    """Return each written mart's row count and the distinct count of its `subject` column."""
    summaries = [
        spark.read.parquet(f"{root}/{mart.folder}").selectExpr(
            f"'{mart.name}' AS mart",
            f"{run_order} AS run_order",
            "count(*) AS row_count",
            f"count(DISTINCT {mart.subject}) AS subject_count",
        )
        for run_order, mart in enumerate(marts, start=1)
    ]
    return reduce(DataFrame.union, summaries)


def publish_marts(
    spark: SparkSession,
    events_path: str,
    cities_path: str,
    root: str,
    marts: Sequence[MartSpec] = MARTS,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Refresh each mart into `file_count` files, or more if needed to meet `target_bytes`, and list the files."""
    configured_marts = [
        replace(
            mart,
            write=partial(
                mart.write, file_count=mart.file_count, target_bytes=target_bytes
            ),
        )
        for mart in marts
    ]
    refresh(spark, events_path, cities_path, root, configured_marts)
    scans = [
        spark.read.parquet(f"{root}/{mart.folder}").selectExpr(
            f"'{mart.name}' AS mart", "_metadata.file_name", "_metadata.file_size"
        )
        for mart in marts
    ]
    file_stats = (
        reduce(DataFrame.union, scans).groupBy("mart", "file_name", "file_size").count()
    )
    return file_stats.selectExpr(
        "mart",
        "row_number() OVER (PARTITION BY mart ORDER BY file_name) AS file_no",
        "count AS row_count",
        "file_size AS size_bytes",
        "sum(count) OVER (PARTITION BY mart) AS mart_rows",
    )


def _fingerprint_inputs(spark: SparkSession, *paths: str) -> str:
    """Hash the input files' paths, sizes and modification times without reading their contents."""
    listing = spark.read.load(
        list(paths), format="binaryFile", recursiveFileLookup=True
    )
    return listing.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]


def _open_journal(
    spark: SparkSession, root: str, input_fingerprint: str, last_mart: MartSpec
) -> str:
    """Return the latest checkpoint directory if its refresh is incomplete and the inputs match, else create one."""
    checkpoint_root = f"{root}/_refreshes"
    latest_run = max(files.list_child_names(spark, checkpoint_root), default="0-none")
    run_number, latest_fingerprint = latest_run.split("-")
    if latest_fingerprint == input_fingerprint and not files.exists(
        spark, f"{checkpoint_root}/{latest_run}/{last_mart.name}"
    ):
        return f"{checkpoint_root}/{latest_run}"
    checkpoint_dir = f"{checkpoint_root}/{int(run_number) + 1:08d}-{input_fingerprint}"
    files.touch(spark, f"{checkpoint_dir}/started")
    return checkpoint_dir


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled rebuild of all three marts and report their sizes, so that an empty mart is easy to spot."""
    dataset = Dataset(spark, data_dir)
    return refresh(
        spark,
        dataset.events_path,
        dataset.cities_path,
        new_scratch_path(spark, "marts"),
    )


def publish_mart_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each of the three marts as a few evenly sized files and return a file manifest for consumers."""
    dataset = Dataset(spark, data_dir)
    return publish_marts(
        spark,
        dataset.events_path,
        dataset.cities_path,
        new_scratch_path(spark, "marts"),
    )
