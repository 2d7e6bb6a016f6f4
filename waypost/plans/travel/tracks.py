"""Tracks and stays, the basis for all reports on travel between zones.

A sender's *track* is their geolocated, dated messages, ordered by date, message id and zone.
A *stay* is a maximal run of consecutive track points in one zone, and a *move* is the transition between two stays.
"""

from pyspark.sql import DataFrame

from waypost.operators.sequences import Sequences
from waypost.operators.zone_map import ZoneMap
from waypost.plans.selections import filter_dated_events, filter_sent_messages


def get_track_points(events: DataFrame, zones: ZoneMap) -> DataFrame:
    """Return the geolocated messages that have a sender and a date, each matched to its zone."""
    return zones.match(filter_dated_events(filter_sent_messages(events)))


class Tracks:
    """All senders' tracks. Every result retains the `order.parts` columns, so it can be passed to `order.scan`."""

    def __init__(self, events: DataFrame, zones: ZoneMap):
        self.order = Sequences.fit(
            filter_dated_events(filter_sent_messages(events)),
            "user_id",
            ["date", "message_id"],
        ).then_by("zone_id")
        self._points = get_track_points(events, zones).select(
            "user_id", "date", "message_id", "zone_id"
        )

    def turns(self, of: str = "zone_id") -> DataFrame:
        """Return the points around each change in the expression `of`, with the previous point's zone as `from_zone`."""
        return self.order.scan(
            self.order.run_ends(self._points, of), previous={"from_zone": "zone_id"}
        )

    def arrivals(self) -> DataFrame:
        """Return the first point of every stay. `from_zone` is null for a sender's first stay."""
        return self.turns().filter("NOT zone_id <=> from_zone")

    def moves(self) -> DataFrame:
        """Return arrivals from another zone, which excludes each sender's first stay."""
        return self.turns().filter("zone_id != from_zone")

    def stays(self) -> DataFrame:
        """Return arrivals with the `days` until the next arrival, or until the track's last date for the final stay."""
        run_endpoints = self.order.run_ends(self._points, "zone_id")
        annotated_endpoints = self.order.scan(
            run_endpoints,
            previous={"from_zone": "zone_id"},
            following={"goes_on": "true"},
        )
        stay_boundaries = self.order.settle(
            annotated_endpoints.filter("goes_on IS NULL OR NOT zone_id <=> from_zone")
        )
        stays = self.order.scan(stay_boundaries, following={"until": "date"}).filter(
            "NOT zone_id <=> from_zone"
        )
        return stays.selectExpr(
            "* EXCEPT (goes_on, until)", "datediff(coalesce(until, date), date) AS days"
        )
