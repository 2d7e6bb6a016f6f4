"""Intermediate tables in the folder that the cluster shares through `spark.checkpoint.dir`.

A written table outlives the loss of any executor, cuts the lineage of iterative jobs, and gives
the optimiser true sizes to choose join strategies by.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, Observation, SparkSession

from waypost.functions.columns import aliased_exprs
from waypost.storage.files import TemporaryFolder

# Scratch tables have no external readers, so these options favour write speed.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_Folders = dict[tuple[str, str], TemporaryFolder]

_application_folders: _Folders = {}
_current_folders: ContextVar[_Folders] = ContextVar("scratch_folders")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Falls back to the system temp directory in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return Path(tempfile.gettempdir()).resolve().as_uri()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the enclosing `scratch_scope`, or else the application, ends."""
    folders = _current_folders.get(_application_folders)
    root = get_scratch_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in folders:
        folders[key] = TemporaryFolder(spark, root)
    return f"{folders[key].path}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in the block on exit, so they do not accumulate in long-running jobs."""
    folders: _Folders = {}
    token = _current_folders.set(folders)
    try:
        yield
    finally:
        _current_folders.reset(token)
        for folder in folders.values():
            folder.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query in the block finishes, instead of at the next garbage collection.

    Intended for a sequence of expensive steps whose results are all materialized.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute `rows` once, write it to a scratch table, and return a DataFrame that reads that table."""
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, label))


def materialize_measured(
    rows: DataFrame, label: str, /, **metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *aliased_exprs(**metric_exprs)), label
    )
    return materialized_df, observation.get


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize `rows` and compute the row count in the same pass."""
    materialized_df, metrics = materialize_measured(rows, label, size="count(*)")
    return materialized_df, metrics["size"]


class IterationCheckpointer:
    """Checkpoints each iteration of a loop to a scratch table, retaining only the latest."""

    def __init__(self, spark: SparkSession, label: str):
        self._root = new_scratch_path(spark, label)
        self._folder: TemporaryFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, and only then delete the previous checkpoint, since `rows` may depend on it."""
        previous_folder, self._folder = self._folder, TemporaryFolder(
            rows.sparkSession, self._root
        )
        materialized_df = _write_and_read_back(rows, f"{self._folder.path}/rows")
        if previous_folder:
            previous_folder.remove()
        return materialized_df

    def store_measured(
        self, rows: DataFrame, /, **metric_exprs: str
    ) -> tuple[DataFrame, dict]:
        """Like `store`, but also compute aggregate metrics in the same pass."""
        observation = Observation()
        return (
            self.store(rows.observe(observation, *aliased_exprs(**metric_exprs))),
            observation.get,
        )


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(**_WRITE_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
