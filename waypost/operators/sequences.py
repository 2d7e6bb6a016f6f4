"""Skew-tolerant window functions over each key's ordered rows.

A plain window sends all rows of a key to one task. This module finds hot keys by sampling and
range-partitions their rows into slices. Each slice is windowed independently, and values that cross
a slice boundary (lag, lead, running sum) are propagated through a summary table with one row per
slice. Sampling only determines the boundaries, which do not affect the result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.columns import aliased_exprs, evaluate_once
from waypost.session import get_shuffle_partitions
from waypost.settings import KEY_ROWS
from waypost.storage.scratch import materialize, materialize_with_count

# The number of slices limits the size of the sample, the boundary table and the slice summaries.
_MAX_SLICES = 65_536
_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 8
_SEED = 20_231_120

# A key is split only if it has at least this many boundaries, so that its slices spread evenly across tasks.
_MIN_BOUNDARIES = 4

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class _ScanTemplate:
    """SQL templates for one type of window scan over the column `{v}`."""

    within: str
    summary: str
    combined: str


_LAG_SCAN = _ScanTemplate(
    within="lag({v}) IGNORE NULLS OVER ({window})",
    summary="max_by({v}, if({v} IS NULL, NULL, {position}))",
    combined="coalesce({v}, {v}_across)",
)
_LEAD_SCAN = _ScanTemplate(
    within="lead({v}) IGNORE NULLS OVER ({window})",
    summary="min_by({v}, if({v} IS NULL, NULL, {position}))",
    combined="coalesce({v}, {v}_across)",
)
_RUNNING_SUM_SCAN = _ScanTemplate(
    within="sum({v}) OVER ({window} " + _CUMULATIVE_FRAME + ")",
    summary="sum({v})",
    combined="{v} + coalesce({v}_across - {v}_slice, 0)",
)
_TOTAL_SUM_SCAN = _ScanTemplate(
    within="sum({v}) OVER ({window} " + _UNBOUNDED_FRAME + ")",
    summary="sum({v})",
    combined="coalesce({v}_across, {v})",
)


@dataclass(frozen=True)
class Sequences:
    """The sort order within each `key` and the slice boundaries of the hot keys.

    Call `fit` once, partition the rows with `spread`, then call `scan` and `attach` as often as
    needed. They all reuse the partitioning from `spread`.
    """

    key: str
    order: tuple[str, ...]
    tie_break: tuple[str, ...] = ()
    cuts: DataFrame | None = None
    hot_keys: tuple = ()
    most_cuts: int = 0
    copies_pile_up: bool = False

    @classmethod
    def fit(cls, rows: DataFrame, key: str, order: Sequence[str]) -> "Sequences":
        """Choose slice boundaries from a sample of `rows`, which need only approximate the data to be scanned."""
        spark = rows.sparkSession
        unsliced = cls(key, tuple(order))
        sort_keys = rows.selectExpr(key, f"struct({', '.join(order)}) AS position")
        rows_per_slice = max(KEY_ROWS.of(spark) // _MIN_BOUNDARIES, 1)
        samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
        sample, sample_count = materialize_with_count(
            sort_keys.sample(samples_per_slice / rows_per_slice, _SEED), "sample"
        )
        if sample_count < samples_per_slice * _MIN_BOUNDARIES:
            return unsliced
        max_slices = min(
            _MAX_SLICES, _SLICES_PER_PARTITION * get_shuffle_partitions(spark)
        )
        boundaries = materialize(
            sample.sample(
                min(1.0, samples_per_slice * max_slices / max(sample_count, 1)), _SEED
            )
            .selectExpr(
                "*",
                f"row_number() OVER (PARTITION BY {key} ORDER BY position) AS place",
            )
            .filter(f"pmod(place, {samples_per_slice}) = 0")
            .groupBy(key)
            .agg(
                *aliased_exprs(
                    cuts="sort_array(collect_set(position))", drawn="count(*)"
                )
            )
            .filter(f"drawn >= {_MIN_BOUNDARIES}"),
            "cuts",
        )
        hot_key_stats = boundaries.selectExpr(
            key, "size(cuts) AS kept", "drawn"
        ).collect()
        if not hot_key_stats:
            return unsliced
        return replace(
            unsliced,
            cuts=boundaries.drop("drawn"),
            hot_keys=tuple(row[key] for row in hot_key_stats),
            most_cuts=max(row.kept for row in hot_key_stats),
            copies_pile_up=any(row.kept < row.drawn for row in hot_key_stats),
        )

    def then_by(self, *columns: str) -> "Sequences":
        """Add tie-break columns for rows with equal `order` values. Such rows are always in the same slice."""
        return replace(self, tie_break=(*self.tie_break, *columns))

    @property
    def parts(self) -> list[str]:
        """The partition columns that identify one task-sized slice. Preserve them in projections."""
        return [self.key, "slice"] if self.hot_keys else [self.key]

    @property
    def window(self) -> str:
        """The ordered SQL window specification for one slice."""
        return f"PARTITION BY {', '.join(self.parts)} ORDER BY {', '.join(self.order + self.tie_break)}"

    def spread(self, rows: DataFrame) -> DataFrame:
        """Assign rows to slices and repartition them by `parts`.

        A later `distinct` or aggregation that includes `parts` then needs no extra shuffle. If a
        sort key has too many duplicates for range partitioning to balance, the repartition is
        skipped so that the aggregation can combine them map-side before the shuffle.
        """
        if self.hot_keys:
            rows = rows.join(F.broadcast(self.cuts), self.key, "left").withColumn(
                "slice", F.lit(0)
            )
            sort_key = f"struct({', '.join(self.order)})"
            for power in reversed(range(self.most_cuts.bit_length())):
                stride = 2**power
                binary_search_step = f"if(get(cuts, slice + {stride - 1}) <= {sort_key}, slice + {stride}, slice)"
                rows = rows.withColumn("slice", F.expr(binary_search_step))
            rows = rows.drop("cuts").withColumn("slice", evaluate_once(F.col("slice")))
        return rows if self.copies_pile_up else rows.repartition(*self.parts)

    def spread_counted(self, rows: DataFrame) -> DataFrame:
        """Like `spread`, but each row represents `count` identical rows. Duplicates are merged only if they cause skew."""
        partitioned = self.spread(rows)
        return (
            partitioned.groupBy(*partitioned.columns).count()
            if self.copies_pile_up
            else partitioned.withColumn("count", F.lit(1))
        )

    def run_ends(self, rows: DataFrame, value: str) -> DataFrame:
        """Partition the rows and keep the first and last of each consecutive run with the same non-null `value`.

        The result is deduplicated and also includes rows adjacent to a slice boundary. Scans that
        depend only on where runs start and end can then process far fewer rows.
        """
        partitioned = self.spread_counted(rows).drop("count")
        previous_value, next_value = (
            f"{window_func}({value}) OVER ({self.window})"
            for window_func in ("lag", "lead")
        )
        endpoints = partitioned.selectExpr(
            "*",
            f"{value} <=> {previous_value} AND {value} <=> {next_value} AS is_inner",
        ).filter("NOT is_inner")
        return self.settle(endpoints.drop("is_inner").distinct())

    def scan(
        self,
        rows: DataFrame,
        *,
        previous: Mapping[str, str] | None = None,
        following: Mapping[str, str] | None = None,
        running: Mapping[str, str] | None = None,
        overall: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add window columns to rows partitioned by `spread`.

        Each keyword argument maps new column names to SQL expressions.
        `previous` and `following` give the nearest non-null value before and after the row.
        `running` sums up to and including the row, and `overall` sums all rows of the key.
        """
        scan_specs = (
            (_LAG_SCAN, previous),
            (_LEAD_SCAN, following),
            (_RUNNING_SUM_SCAN, running),
            (_TOTAL_SUM_SCAN, overall),
        )
        scans = {name: scan for scan, columns in scan_specs for name in columns or {}}
        scan_inputs = rows.select(
            "*",
            *[
                column
                for _, columns in scan_specs
                for column in aliased_exprs(**(columns or {}))
            ],
        )
        slice_results = scan_inputs.withColumns(
            {
                name: F.expr(scan.within.format(v=name, window=self.window))
                for name, scan in scans.items()
            }
        )
        if not self.hot_keys:
            return slice_results
        joined = slice_results.join(
            F.broadcast(self._across_slices(scan_inputs, scans)), self.parts, "left"
        )
        return joined.select(
            *rows.columns,
            *aliased_exprs(
                **{name: scan.combined.format(v=name) for name, scan in scans.items()}
            ),
        )

    def settle(self, rows: DataFrame) -> DataFrame:
        """Materialize a scan result if there are hot keys, because the next scan then reads its input twice."""
        return materialize(rows, "scanned") if self.hot_keys else rows

    def attach(self, rows: DataFrame, lookup: DataFrame) -> DataFrame:
        """Join a lookup table with one row per key to the output of `spread`, replicating each row across its key's slices."""
        if self.hot_keys:
            slice_ids = F.expr("explode(sequence(0, coalesce(array_size(cuts), 0)))")
            lookup = (
                lookup.join(F.broadcast(self.cuts), self.key, "left")
                .withColumn("slice", slice_ids)
                .drop("cuts")
            )
        return rows.join(lookup, self.parts)

    def _across_slices(
        self, scan_inputs: DataFrame, scans: Mapping[str, _ScanTemplate]
    ) -> DataFrame:
        """Summarise each slice of the hot keys, and run the same scans over those summaries."""
        sort_key = f"struct({', '.join(self.order + self.tie_break)})"
        window = f"PARTITION BY {self.key} ORDER BY slice"
        summary_exprs = {
            f"{name}_slice": scan.summary.format(v=name, position=sort_key)
            for name, scan in scans.items()
        }
        cross_slice_exprs = {
            f"{name}_across": scan.within.format(v=f"{name}_slice", window=window)
            for name, scan in scans.items()
        }
        hot_rows = scan_inputs.filter(F.col(self.key).isin(*self.hot_keys))
        return (
            hot_rows.groupBy(*self.parts)
            .agg(*aliased_exprs(**summary_exprs))
            .select("*", *aliased_exprs(**cross_slice_exprs))
        )
