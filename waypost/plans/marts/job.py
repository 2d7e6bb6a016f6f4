"""The job shared by all marts: validate the inputs, build the mart and overwrite its output directory."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from waypost.operators.zone_map import ZoneMap
from waypost.sources.events import read_events, require_event_schema
from waypost.sources.places import read_places
from waypost.storage.folders import overwrite_balanced
from waypost.storage.scratch import scratch_scope


@dataclass(frozen=True)
class MartJob:
    """Entry point for a mart that `build` computes from events and zones."""

    build: Callable[[DataFrame, ZoneMap], DataFrame]

    @scratch_scope()
    def __call__(
        self,
        spark: SparkSession,
        events_path: str,
        cities_path: str,
        output_path: str,
        file_count: int | None = None,
        target_bytes: int | None = None,
    ) -> DataFrame:
        """Build the mart, overwrite `output_path` with it and return the written data.

        Inputs with the wrong schema fail before the existing mart is modified. See `overwrite_balanced` for file sizing.
        """
        require_event_schema(spark, events_path)
        zones = ZoneMap(read_places(spark, cities_path))
        return overwrite_balanced(
            self.build(read_events(spark, events_path), zones),
            output_path,
            file_count,
            target_bytes,
        )
