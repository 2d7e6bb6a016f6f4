"""Incrementally update the zone mart by overwriting only the month partitions that a batch changes."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.dataset import Dataset
from waypost.functions.columns import aliased_exprs
from waypost.operators.zone_map import ZoneMap
from waypost.plans.incremental.ledger import MessageLedger, SenderDailySummary
from waypost.plans.marts import zones as mart
from waypost.sources.feed import split_by_arrival
from waypost.storage import files
from waypost.storage.folders import (
    NULL_PARTITION,
    overwrite,
    overwrite_partitions,
    read_like,
)
from waypost.storage.keyed_table import KeyedTable
from waypost.storage.scratch import new_scratch_path, scratch_scope

_CELLS_SCHEMA = "month date, week date, zone_id string, " + ", ".join(
    f"{name} bigint" for name in mart.COUNT_COLUMNS
)


class IncrementalZoneMart:
    """The zone mart under `root`, partitioned by month and equivalent to a full rebuild over all applied events.

    Each batch is merged into the ledger, the resulting deltas are added to the stored cell counts, and month
    partitions that no longer match those counts are overwritten. Each step is safe to retry after an interruption.
    """

    def __init__(self, spark: SparkSession, root: str, zones: ZoneMap):
        self.spark = spark
        self.zones = zones
        self.path = f"{root}/{mart.FOLDER}"
        self.ledger = MessageLedger(
            spark, f"{root}/event_ledger", mart.PRECEDENCE_COLUMNS
        )
        summary_schema = "message_id bigint, zone_id string"
        self.days = SenderDailySummary(
            spark,
            f"{root}/sender_days",
            self.ledger,
            "message_from",
            summary_schema,
            _get_latest_per_sender_day,
        )
        self.cells = KeyedTable(
            spark, f"{root}/zone_cells", _CELLS_SCHEMA, mart.CELL_KEYS
        )

    def start(self, events: DataFrame) -> None:
        """Run the initial load of the mart, unless it is already initialized."""
        self.ledger.start(mart.deduplicate_events(events, self.zones))
        self._catch_up()
        self._publish()

    def apply(self, events: DataFrame) -> set[dt.date | None]:
        """Merge new or late-arriving events and return the months that were overwritten."""
        self._catch_up()
        self.ledger.absorb(mart.deduplicate_events(events, self.zones))
        self._catch_up()
        return self._publish()

    def read(self) -> DataFrame:
        """Read the published mart."""
        return self._stored(mart.build_mart_from_cells(self.cells.read()))

    def _stored(self, template_df: DataFrame) -> DataFrame:
        return (
            read_like(template_df, self.path)
            if files.exists(self.spark, self.path)
            else template_df.filter("false")
        )

    @scratch_scope()
    def _catch_up(self) -> None:
        version = self.ledger.version()
        if self.cells.has(version):
            return
        if version == 0:
            self.cells.replace(
                version,
                mart.aggregate_cell_counts(
                    self.ledger.rows(), mart.get_last_sender_zones(self.days.start())
                ),
            )
            return
        totals = (
            self.cells.read().union(self._corrections(version)).groupBy(*mart.CELL_KEYS)
        )
        totals = totals.agg(
            *aliased_exprs(**{name: f"sum({name})" for name in mart.COUNT_COLUMNS})
        )
        self.cells.replace(version, totals.filter("events > 0"))

    def _corrections(self, version: int) -> DataFrame:
        """Compute per-cell count deltas for a ledger version. Superseded events and previous sender zones count as -1."""
        signed_entries = self.ledger.changes(version).selectExpr(
            "message_id",
            f"stack(2, struct({', '.join(mart.PRECEDENCE_COLUMNS)}), 1, displaced, -1) AS (entry, sign)",
        )
        event_deltas = signed_entries.filter("entry IS NOT NULL").selectExpr(
            "message_id", "entry.*", "sign"
        )
        affected_senders = self.days.follow(version)
        current_zones, previous_zones = (
            mart.get_last_sender_zones(
                self.days.table.read(as_of, among=affected_senders)
            ).withColumn("sign", F.lit(sign))
            for as_of, sign in ((version, 1), (version - 1, -1))
        )
        return mart.aggregate_cell_counts(
            event_deltas, current_zones.union(previous_zones), weight="sign"
        )

    def _publish(self) -> set[dt.date | None]:
        """Overwrite the month partitions that no longer match the stored cell counts."""
        expected = mart.build_mart_from_cells(self.cells.read())
        signed_rows = expected.withColumn("side", F.lit(1)).union(
            self._stored(expected).withColumn("side", F.lit(-1))
        )
        changed_months = (
            signed_rows.repartition("month")
            .groupBy(*expected.columns)
            .agg(*aliased_exprs(balance="sum(side)", is_wanted="bool_or(side > 0)"))
            .groupBy("month")
            .agg(
                *aliased_exprs(
                    differs="bool_or(balance != 0)", has_rows="bool_or(is_wanted)"
                )
            )
            .filter("differs")
            .collect()
        )
        non_empty_months = [
            str(row.month or NULL_PARTITION) for row in changed_months if row.has_rows
        ]
        if non_empty_months:
            partition_value = F.expr(f"coalesce(string(month), '{NULL_PARTITION}')")
            overwrite_partitions(
                expected.filter(partition_value.isin(non_empty_months)),
                self.path,
                ["month"],
            )
        for row in changed_months:
            if not row.has_rows:
                overwrite(
                    expected.drop("month").filter("false"),
                    f"{self.path}/month={row.month or NULL_PARTITION}",
                )
        return {row.month for row in changed_months}


def _get_latest_per_sender_day(kept: DataFrame) -> DataFrame:
    id_aggs = aliased_exprs(
        first_id="min(message_id)",
        last_id="max(message_id)",
        message_id="max(message_id)",
    )
    return kept.groupBy("message_from", "date").agg(
        *id_aggs, *aliased_exprs(zone_id="max(struct(message_id, zone_id)).zone_id")
    )


def zone_mart_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed in two batches, each overwriting only the months it changes, and return the zone mart."""
    dataset = Dataset(spark, data_dir)
    zone_mart = IncrementalZoneMart(
        spark, new_scratch_path(spark, "stored-zone-mart"), dataset.zones()
    )
    zone_mart.start(dataset.events())
    for batch in split_by_arrival(dataset.feed(), 2):
        zone_mart.apply(batch)
    return zone_mart.read()
