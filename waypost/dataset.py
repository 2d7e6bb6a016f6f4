"""Accessors for the standard input tables in a data directory."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from waypost.operators.zone_map import ZoneMap
from waypost.sources.events import flatten, read_events, read_nested_feed
from waypost.sources.places import read_places
from waypost.sources.timezones import read_city_timezones, read_timezone_areas

# Last date of the stored events, after which the feed begins. The built-in model queries use it as their split date.
LAST_STORED_DAY = dt.date(2024, 4, 21)


@dataclass(frozen=True)
class Dataset:
    """A data directory that stores each table as a `<name>.parquet` file or subdirectory."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    @property
    def events_path(self) -> str:
        return self.path("geo_events")

    @property
    def cities_path(self) -> str:
        return self.path("geo_cities")

    def events(self) -> DataFrame:
        return read_events(self.spark, self.events_path)

    def nested_feed(self) -> DataFrame:
        return read_nested_feed(self.spark, self.path("geo_event_feed"))

    def feed(self) -> DataFrame:
        return flatten(self.nested_feed())

    def cities(self) -> DataFrame:
        return read_places(self.spark, self.cities_path)

    def localities(self) -> DataFrame:
        return read_places(self.spark, self.path("geo_localities"))

    def place_files(self) -> DataFrame:
        return self.spark.read.schema("file_name string, content string").parquet(
            self.path("place_files")
        )

    def timezone_areas(self) -> DataFrame:
        return read_timezone_areas(self.spark, self.path("timezone_areas"))

    def zones(self) -> ZoneMap:
        return ZoneMap(self.cities())

    def zones_with_timezones(self) -> ZoneMap:
        """Return a zone map that includes each city's `tz` and `known_tz` columns."""
        timezones_df = read_city_timezones(self.spark, self.path("city_timezones"))
        return ZoneMap(self.cities().join(timezones_df, "id", "left"))
