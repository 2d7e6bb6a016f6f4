"""Merge-on-read upserts on plain Parquet.

Each update writes a new subdirectory: usually a delta, `<version>-changes`, with only the changed
rows, and periodically a full snapshot, `<version>-full`. A version is committed once Spark writes its
`_SUCCESS` marker. As a result, write cost scales with the changes, an interrupted update leaves the
table unchanged, and committed versions are immutable. Files are sorted by key, so a read of a few
id ranges can skip the rest.

A writer deletes its own versions once two newer snapshots exist. Versions from earlier runs are
never deleted: `superseded` lists them for the data lake's retention policy.
"""

import itertools
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waypost.functions.columns import suffix_columns
from waypost.operators.extremes import top_n_per_key
from waypost.operators.joins import anti_join, semi_join
from waypost.settings import COMPACT_AFTER
from waypost.storage import files
from waypost.storage.folders import build_id_range_filter, read_existing

_VERSION_DIR_PATTERN = re.compile(r"(\d+)-(full|changes)")

# Readers skip whole pages of a sorted file, so small pages keep selective reads cheap even if a file spans all keys.
_PAGE_ROWS = 4_096


class _Version(NamedTuple):
    number: int
    is_full: bool
    path: str


class KeyedTable:
    """A versioned, single-writer table with one row per key. Null is a valid key value."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._schema = schema
        self.columns = StructType.fromDDL(schema).names
        self._written: dict[str, files.NewFolder] = {}

    def version(self) -> int | None:
        """Return the latest committed version number, or None if the table has never been written."""
        live_versions = self._live_versions()
        return live_versions[0].number if live_versions else None

    def newest_path(self) -> str:
        """Return the directory of the latest committed version."""
        return next(self._finished()).path

    def next_version(self) -> int:
        """Return the lowest number available for a new version."""
        latest = self.version()
        return 0 if latest is None else latest + 1

    def has(self, version: int) -> bool:
        """Return whether the table is at or past `version`."""
        return version < self.next_version()

    def read(
        self,
        version: int | None = None,
        among: DataFrame | None = None,
        where: Column | None = None,
        size: int | None = None,
        extent: tuple[int, int] | None = None,
    ) -> DataFrame:
        """Read the table as of `version`, which defaults to the latest.

        `among` restricts the result to its keys. It holds the leading key columns; the first must be an integer.
        `where` is a predicate on key columns. Both filters are pushed down to the scan, ahead of the merge.
        `size` is the row count of a materialized `among`; passing it avoids shuffling non-matching rows.
        `extent` is the minimum and maximum of the first column of `among`; passing it avoids a scan of `among`.
        """
        if version is not None and version < self._oldest_kept():
            raise ValueError(f"Version {version} of {self.path} is superseded.")
        live_versions = self._live_versions(version)
        delta_paths = [entry.path for entry in live_versions if not entry.is_full]
        snapshot_df = read_existing(
            self.spark,
            self._schema,
            [entry.path for entry in live_versions if entry.is_full],
        )
        inserts_df, updates_df = (
            self._scan_changes(delta_paths, is_new) for is_new in ("true", "false")
        )
        base_df = snapshot_df.selectExpr("*", "-1L AS version").union(
            inserts_df.drop("is_deleted")
        )
        if where is not None:
            base_df, updates_df = base_df.filter(where), updates_df.filter(where)
        if among is not None and live_versions:
            range_filter = build_id_range_filter(
                self.keys[0], among.select(self.keys[0], self.keys[0]), extent
            )
            base_df, updates_df = (
                semi_join(df.filter(range_filter), among, among.columns, size)
                for df in (base_df, updates_df)
            )
        latest_df = (
            top_n_per_key(updates_df, self.keys, "version DESC", 1)
            if len(delta_paths) > 1
            else updates_df
        )
        is_replaced = " AND ".join(
            [
                *(f"{key} <=> {key}_later" for key in self.keys),
                "version < version_later",
            ]
        )
        unchanged_df = base_df.join(
            suffix_columns(updates_df.select(*self.keys, "version"), "later"),
            F.expr(is_replaced),
            "left_anti",
        )
        return (
            latest_df.filter("NOT is_deleted")
            .selectExpr(*self.columns)
            .union(unchanged_df.drop("version"))
        )

    def written_in(self, version: int) -> DataFrame:
        """Return the rows written by one version: its upserts, or the whole table for a snapshot."""
        paths = [
            entry.path
            for entry in self._live_versions(version)
            if entry.number == version
        ]
        written_df = read_existing(
            self.spark, f"{self._schema}, is_deleted boolean", paths
        )
        return written_df.filter("is_deleted IS NOT TRUE").selectExpr(*self.columns)

    def replace(self, version: int, rows: DataFrame, by_range: bool = True) -> None:
        """Write `rows` as a full snapshot. No-op if the table is already at or past `version`.

        `by_range` range-partitions the files by key, which computes the last stage of `rows` twice
        and adds a shuffle. Otherwise, rows are only sorted within their existing partitions.
        """
        if not self.has(version):
            rows = rows.selectExpr(*self.columns)
            sorted_df = (
                rows.orderBy(*self.keys)
                if by_range
                else rows.sortWithinPartitions(*self.keys)
            )
            self._write(sorted_df, f"{version:012d}-full")
            for path in self._written.keys() & set(self.superseded()):
                self._written.pop(path).remove()

    def superseded(self) -> list[str]:
        """List the version directories older than the second-latest snapshot, which readers no longer need."""
        min_retained_version = self._oldest_kept()
        return [
            entry.path
            for entry in self._subfolders()
            if entry.number < min_retained_version
        ]

    def upsert(self, version: int, changes_df: DataFrame) -> None:
        """Upsert `changes_df`, which must have at most one row per key.

        No-op if the table is already at or past `version`.

        The optional `is_deleted` flag marks a row as a tombstone that deletes its key. The optional `is_new`
        flag is the caller's guarantee that the key is not currently in the table, so readers can skip merging it.
        """
        live_versions = self._live_versions()
        if live_versions and live_versions[0].number >= version:
            return
        flag_exprs = [
            flag if flag in changes_df.columns else f"false AS {flag}"
            for flag in ("is_deleted", "is_new")
        ]
        changes_df = changes_df.selectExpr(
            *self.columns, *flag_exprs, f"{version}L AS version"
        )
        if sum(not entry.is_full for entry in live_versions) >= COMPACT_AFTER.of(
            self.spark
        ):
            self.replace(version, self._apply(self.read(), changes_df))
        else:
            self._write(
                changes_df.sortWithinPartitions("is_new", *self.keys),
                f"{version:012d}-changes",
                "is_new",
            )

    def _apply(self, rows: DataFrame, changes_df: DataFrame) -> DataFrame:
        return (
            changes_df.filter("NOT is_deleted")
            .selectExpr(*self.columns)
            .union(anti_join(rows, changes_df, self.keys))
        )

    def _scan_changes(self, delta_paths: list[str], is_new: str) -> DataFrame:
        paths = [f"{delta_path}/is_new={is_new}" for delta_path in delta_paths]
        return read_existing(
            self.spark, f"{self._schema}, is_deleted boolean, version bigint", paths
        )

    def _write(
        self, rows: DataFrame, version_dir: str, partition_by: str | None = None
    ) -> None:
        path = f"{self.path}/{version_dir}"
        if not files.exists(self.spark, path):
            self._written[path] = files.NewFolder(self.spark, path)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer = writer.option("parquet.page.row.count.limit", _PAGE_ROWS)
        writer.parquet(path, mode="overwrite", partitionBy=partition_by)

    def _subfolders(self) -> list[_Version]:
        """List all versions, committed or not, newest first."""
        matches = filter(
            None,
            map(
                _VERSION_DIR_PATTERN.fullmatch,
                reversed(files.list_child_names(self.spark, self.path)),
            ),
        )
        return [
            _Version(int(match[1]), match[2] == "full", f"{self.path}/{match[0]}")
            for match in matches
        ]

    def _finished(self) -> Iterator[_Version]:
        return (
            entry
            for entry in self._subfolders()
            if files.exists(self.spark, f"{entry.path}/_SUCCESS")
        )

    def _oldest_kept(self) -> int:
        snapshot_versions = (
            entry.number for entry in self._finished() if entry.is_full
        )
        return next(itertools.islice(snapshot_versions, 1, None), 0)

    def _live_versions(self, max_version: int | None = None) -> list[_Version]:
        """List the committed versions that make up the table, from the newest back to the latest snapshot."""
        live_versions = []
        for entry in self._finished():
            if max_version is None or entry.number <= max_version:
                live_versions.append(entry)
                if entry.is_full:
                    break
        return live_versions
