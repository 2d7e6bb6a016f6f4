"""Persistent deduplication state that tracks the current row for each message id.

The user and zone marts both keep one row per message id, and a late-arriving event can supersede a
row that was already aggregated. The ledger stores each current row with the row it superseded, so a
mart can be corrected without rescanning the events. It is sorted by id, and ids increase over time,
so a batch reads only the id ranges around its own messages.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.functions.columns import suffix_columns
from waypost.operators.joins import broadcast_if_small, semi_join
from waypost.storage.folders import build_id_range_filter
from waypost.storage.keyed_table import KeyedTable
from waypost.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_measured,
    scratch_scope,
)


class MessageLedger:
    """Keeps, per message id, the row that sorts first by the `precedence` columns (a mapping of name to SQL type)."""

    def __init__(self, spark: SparkSession, path: str, precedence: Mapping[str, str]):
        fields = ", ".join(
            f"{name} {sql_type}" for name, sql_type in precedence.items()
        )
        self._row = f"struct({', '.join(precedence)})"
        self._row_type = f"struct<{fields}>"
        schema = (
            f"message_id bigint, {fields}, displaced {self._row_type}, since bigint"
        )
        self._table = KeyedTable(spark, path, schema, ["message_id"])

    def version(self) -> int:
        """Return the current version: 0 after `start`, incremented by each `absorb`."""
        version = self._table.version()
        if version is None:
            raise RuntimeError(
                f"The ledger at {self._table.path} has not been started."
            )
        return version

    def start(self, kept: DataFrame) -> None:
        """Initialize the ledger from `kept` (one row per message id). No-op if already initialized."""
        initial_rows = kept.selectExpr(
            "*", f"cast(NULL AS {self._row_type}) AS displaced", "0L AS since"
        )
        self._table.replace(0, initial_rows, by_range=False)

    @scratch_scope()
    def absorb(self, kept: DataFrame) -> None:
        """Upsert the rows of `kept` (one per message id) that are new or take precedence over the stored row."""
        version = self.version() + 1
        kept, row_count, id_bounds = _materialize_with_id_range(
            kept, "delivered", "message_id"
        )
        stored = self._table.read(
            among=kept.select("message_id"), size=row_count, extent=id_bounds
        )
        stored = stored.selectExpr(
            "message_id AS rival_id", f"{self._row} AS displaced"
        )
        joined = kept.join(stored, F.expr("message_id <=> rival_id"), "left")
        updates = joined.filter(f"displaced IS NULL OR {self._row} < displaced")
        self._table.upsert(
            version,
            updates.selectExpr(
                "*", f"{version}L AS since", "displaced IS NULL AS is_new"
            ),
        )

    def rows(
        self,
        id_ranges: DataFrame | None = None,
        id_bounds: tuple[int, int] | None = None,
    ) -> DataFrame:
        """Return the current rows. With `id_ranges` (see `build_id_range_filter`), the scan skips most other ids."""
        return self._table.read(
            where=(
                None
                if id_ranges is None
                else build_id_range_filter("message_id", id_ranges, id_bounds)
            )
        )

    def changes(self, version: int) -> DataFrame:
        """Return the rows inserted or updated in `version`, with any superseded row in `displaced`."""
        return self._table.written_in(version).filter(f"since = {version}")


class SenderDailySummary:
    """Stored aggregates of ledger rows by sender and date, so that a batch recomputes only the affected days.

    `summarize` aggregates ledger rows into one row per (`sender`, date) with the DDL columns in `summary`,
    plus `first_id` and `last_id`, which give the day's message id range in the ledger.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ledger: MessageLedger,
        sender: str,
        summary: str,
        summarize: Callable[[DataFrame], DataFrame],
    ):
        self._ledger = ledger
        self._sender = sender
        self._summarize = summarize
        schema = (
            f"{sender} bigint, date date, first_id bigint, last_id bigint, {summary}"
        )
        self.table = KeyedTable(spark, path, schema, [sender, "date"])

    def start(self) -> DataFrame:
        """Return the summaries, initializing them from the ledger's first version if needed."""
        if not self.table.has(0):
            self.table.replace(
                0,
                self._summarize(self._ledger.rows().dropna(subset=self._sender)),
                by_range=False,
            )
        return self.table.read()

    def follow(self, version: int) -> DataFrame:
        """Update the summaries to the ledger's latest `version` and return the senders affected by it."""
        keys = self.table.keys
        stacked_keys_sql = f"stack(2, {self._sender}, date, displaced.{self._sender}, displaced.date) AS ({', '.join(keys)})"
        affected_days = (
            self._ledger.changes(version)
            .selectExpr(stacked_keys_sql)
            .dropna(subset=self._sender)
            .distinct()
        )
        affected_days, row_count, id_bounds = _materialize_with_id_range(
            affected_days, "touched-days", self._sender
        )
        if not self.table.has(version):
            self.table.upsert(
                version,
                self._redo(
                    version,
                    self.table.read(
                        among=affected_days, size=row_count, extent=id_bounds
                    ),
                ),
            )
        return broadcast_if_small(
            *materialize_with_count(
                affected_days.select(self._sender).distinct(), "affected-senders"
            )
        )

    def _redo(self, version: int, stale_days: DataFrame) -> DataFrame:
        """Recompute the affected summaries and return the changes. Only `stale_days` have older rows in the ledger."""
        keys = self.table.keys
        stale_days = stale_days.select(*keys, "first_id", "last_id")
        stale_days, row_count, id_bounds = _materialize_with_id_range(
            stale_days, "outdated-days", "first_id"
        )
        older_rows = self._ledger.rows(
            stale_days.select("first_id", "last_id"), id_bounds
        ).filter(f"since < {version}")
        day_rows = semi_join(older_rows, stale_days, keys, row_count).union(
            self._ledger.changes(version).dropna(subset=self._sender)
        )
        recomputed = self._summarize(
            materialize(day_rows.drop("displaced", "since"), "day-rows")
        )
        previous_keys = suffix_columns(
            stale_days.selectExpr(*keys, "true AS exists"), "before"
        )
        join_condition = F.expr(" AND ".join(f"{key} <=> {key}_before" for key in keys))
        joined = recomputed.withColumn("exists_now", F.lit(True)).join(
            previous_keys, join_condition, "full"
        )
        changes = joined.withColumns(
            {key: F.coalesce(key, f"{key}_before") for key in keys}
        )
        return changes.selectExpr(
            "*", "exists_now IS NULL AS is_deleted", "exists_before IS NULL AS is_new"
        )


def _materialize_with_id_range(
    df: DataFrame, label: str, id_column: str
) -> tuple[DataFrame, int, tuple[int, int]]:
    """Like `materialize_with_count`, but also compute the min and max of `id_column` in the same pass."""
    materialized, metrics = materialize_measured(
        df, label, size="count(*)", low=f"min({id_column})", high=f"max({id_column})"
    )
    return materialized, metrics["size"], (metrics["low"] or 0, metrics["high"] or 0)
