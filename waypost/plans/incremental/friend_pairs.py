"""Incrementally compute which friend suggestions to add and remove when new events arrive.

A pair can only change if one of its users sent a message or joined a channel, so only those users' pairs are recomputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.dataset import Dataset
from waypost.functions.columns import aliased_exprs
from waypost.operators.joins import broadcast_if_small, lookup_join
from waypost.operators.proximity import with_grid_cell, explode_probe_cells
from waypost.plans.selections import filter_sent_messages
from waypost.plans.social import (
    PAIR_KEYS,
    RECENCY_COLUMNS,
    SUGGESTION_RADIUS_KM,
    Neighbourhood,
    symmetrize_pairs,
    get_channel_joins,
    last_messages,
    memberships,
    get_messaged_pairs,
)
from waypost.storage.keyed_table import KeyedTable
from waypost.storage.scratch import (
    materialize,
    materialize_with_count,
    new_scratch_path,
    scratch_scope,
)

_MEMBERSHIP_KEYS = ["user_id", "channel_id"]

_REMOVAL_REASON_SQL = """CASE
    WHEN NOT is_published THEN NULL
    WHEN wrote THEN 'wrote'
    WHEN lost_left OR lost_right THEN 'unlocated'
    ELSE 'moved'
END"""


class UserFacts:
    """Event summary tables under `root`, updated incrementally without rescanning historical events."""

    def __init__(self, spark: SparkSession, root: str):
        message_schema = (
            "user_id bigint, date date, message_id bigint, lat double, lon double"
        )
        self.last_messages = KeyedTable(
            spark, f"{root}/last_messages", message_schema, ["user_id"]
        )
        self.memberships = KeyedTable(
            spark,
            f"{root}/memberships",
            "user_id bigint, channel_id bigint",
            _MEMBERSHIP_KEYS,
        )
        self.in_touch = open_published_pairs(spark, f"{root}/in_touch")

    @classmethod
    def of(cls, events: DataFrame, root: str) -> "UserFacts":
        """Open the tables under `root`, initializing them from `events` if they do not exist yet."""
        facts = cls(events.sparkSession, root)
        facts.last_messages.replace(0, last_messages(events))
        facts.memberships.replace(0, memberships(events))
        facts.in_touch.replace(0, get_messaged_pairs(events))
        return facts

    @scratch_scope()
    def absorb(self, events: DataFrame) -> None:
        """Upsert only the rows that `events` add or change. Replayed events have no effect."""
        latest, row_count = materialize_with_count(
            last_messages(events), "last-messages"
        )
        recency_sql = f"struct({', '.join(RECENCY_COLUMNS)})"
        stored = self.last_messages.read(
            among=broadcast_if_small(latest.select("user_id"), row_count)
        )
        joined = latest.join(
            stored.selectExpr("user_id", f"{recency_sql} AS stored"), "user_id", "left"
        )
        updates = joined.filter(f"stored IS NULL OR {recency_sql} > stored")
        self.last_messages.upsert(self.last_messages.next_version(), updates)
        for table, incoming in (
            (self.memberships, memberships(events)),
            (self.in_touch, get_messaged_pairs(events)),
        ):
            incoming, row_count = materialize_with_count(incoming, "facts")
            inserts = incoming.join(
                table.read(among=broadcast_if_small(incoming, row_count)),
                table.keys,
                "left_anti",
            )
            table.upsert(
                table.next_version(), inserts.withColumn("is_new", F.lit(True))
            )

    def neighbourhood(self, target_users: DataFrame | None = None) -> Neighbourhood:
        """Build the `Neighbourhood` used to generate suggestions, counting each membership once.

        If `target_users` (user_id) is given, include only members who are candidate matches for those users.
        """
        user_positions = (
            self.last_messages.read()
            .filter("lat IS NOT NULL")
            .select("user_id", "lat", "lon")
        )
        members = self.memberships.read()
        if target_users is not None:
            target_positions = self.last_messages.read(among=target_users).filter(
                "lat IS NOT NULL"
            )
            probe_cells = (
                explode_probe_cells(target_positions, SUGGESTION_RADIUS_KM)
                .select("cell")
                .distinct()
            )
            nearby_users = lookup_join(
                with_grid_cell(user_positions, SUGGESTION_RADIUS_KM),
                probe_cells,
                ["cell"],
                "left_semi",
            )
            channels = (
                self.memberships.read(among=target_users)
                .select("channel_id")
                .distinct()
            )
            user_positions = nearby_users.select(*user_positions.columns)
            members = lookup_join(members, channels, ["channel_id"])
        members = lookup_join(members, user_positions, ["user_id"]).withColumn(
            "times_joined", F.lit(1)
        )
        return Neighbourhood(materialize(members, "members"), self.in_touch.read())


def open_published_pairs(spark: SparkSession, path: str) -> KeyedTable:
    """The stored table of suggested pairs, with user_left < user_right."""
    return KeyedTable(spark, path, "user_left bigint, user_right bigint", PAIR_KEYS)


def find_changes(
    published: DataFrame, facts: UserFacts, new_events: DataFrame
) -> DataFrame:
    """Merge `new_events` into `facts` and return the pairs 'added' or 'removed' relative to `published`.

    A removal's `reason` is the first that applies: 'wrote', 'unlocated' (a user no longer has a position) or 'moved'.
    """
    facts.absorb(new_events)
    active_users = (
        filter_sent_messages(new_events)
        .select("user_id")
        .union(get_channel_joins(new_events).select("user_id"))
        .distinct()
    )
    active_users = broadcast_if_small(
        *materialize_with_count(active_users, "active-users")
    )
    affected_pairs, pair_count = materialize_with_count(
        _find_affected_pairs(
            published, facts.neighbourhood(active_users), active_users
        ),
        "reviewed",
    )
    messaged_pairs = facts.in_touch.read(
        among=broadcast_if_small(affected_pairs.select(*PAIR_KEYS), pair_count)
    )
    unlocated_users = (
        facts.last_messages.read(among=active_users)
        .filter("lat IS NULL")
        .selectExpr("user_id", "true")
    )
    return (
        affected_pairs.join(
            messaged_pairs.withColumn("wrote", F.lit(True)), PAIR_KEYS, "left"
        )
        .filter("is_published != (is_near AND wrote IS NULL)")
        .join(unlocated_users.toDF("user_left", "lost_left"), "user_left", "left")
        .join(unlocated_users.toDF("user_right", "lost_right"), "user_right", "left")
        .selectExpr(
            *PAIR_KEYS,
            "if(is_published, 'removed', 'added') AS change",
            f"{_REMOVAL_REASON_SQL} AS reason",
        )
    )


def _find_affected_pairs(
    published: DataFrame, neighbourhood: Neighbourhood, users: DataFrame
) -> DataFrame:
    """Return the pairs involving `users`, flagged with `is_published` and `is_near` (nearby and sharing a channel)."""
    existing_pairs = symmetrize_pairs(published).join(
        users.toDF("user_left"), "user_left", "left_semi"
    )
    nearby_pairs = neighbourhood.fellow_members(
        neighbourhood.members.join(users, "user_id", "left_semi")
    )
    return (
        existing_pairs.selectExpr(
            "user_left AS one", "user_right AS other", "true AS is_old"
        )
        .union(nearby_pairs.selectExpr("user_id_left", "user_id_right", "false"))
        .filter("one != other")
        .groupBy(
            *aliased_exprs(
                user_left="least(one, other)", user_right="greatest(one, other)"
            )
        )
        .agg(
            *aliased_exprs(
                is_published="bool_or(is_old)", is_near="bool_or(NOT is_old)"
            )
        )
    )


def apply_changes(table: KeyedTable, changes: DataFrame) -> None:
    """Insert added pairs into the table and delete removed ones. This operation is idempotent."""
    table.upsert(
        table.next_version(),
        changes.selectExpr(*PAIR_KEYS, "change = 'removed' AS is_deleted"),
    )


def friend_mart_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's changes to the published suggestions, so that only the delta is sent downstream."""
    dataset = Dataset(spark, data_dir)
    facts = UserFacts.of(dataset.events(), new_scratch_path(spark, "user-facts"))
    table = open_published_pairs(spark, new_scratch_path(spark, "published-pairs"))
    table.replace(0, facts.neighbourhood().suggested_pairs())
    changes = materialize(
        find_changes(table.read(), facts, dataset.feed()), "pair-changes"
    )
    apply_changes(table, changes)
    return changes
