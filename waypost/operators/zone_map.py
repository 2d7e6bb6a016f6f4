"""Match positions to the nearest centre in a list of places."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, Row

from waypost.functions.columns import evaluate_once
from waypost.functions.geo import (
    EARTH_RADIUS_KM,
    to_cartesian,
    haversine_km,
    is_valid_position,
    unit_vector,
)
from waypost.operators.joins import TOO_LARGE_TO_BROADCAST, lookup_join
from waypost.operators.nearest import TIE_TOLERANCE_KM, with_nearest_place
from waypost.settings import INLINE_PLACES
from waypost.storage.scratch import materialize


class ZoneMap:
    """Assigns each position to the zone of its nearest place.

    `places` has the columns id, lat and lon. Matched rows gain `zone_id`, `distance` (km to the
    centre) and any additional columns of `places`, such as `city`. Centres whose chord distances
    differ by at most `TIE_TOLERANCE_KM` are tied; ties are broken by the lexicographically lowest id.

    A short list is inlined as a single arithmetic expression, so matching needs no join or shuffle
    and works on streaming DataFrames. A longer list uses a spatial join.
    """

    def __init__(self, places: DataFrame):
        self.places = places
        self._details = [
            name for name in places.columns if name not in ("id", "lat", "lon")
        ]
        limit = INLINE_PLACES.of(places.sparkSession)
        head = places.limit(limit + 1).collect()
        self._short_list = (
            sorted(head, key=lambda place: place.id) if len(head) <= limit else None
        )

    def match(self, df: DataFrame) -> DataFrame:
        """Filter to rows with valid `lat` and `lon` and add their zone columns."""
        valid_df = df.filter(is_valid_position())
        if self._short_list == []:
            valid_df = valid_df.filter("false")
        return self._unpack(self._with_place(valid_df), df.columns)

    def annotate(self, df: DataFrame) -> DataFrame:
        """Add zone columns to all rows. Rows without a valid position get null zone columns and coordinates."""
        return self._unpack(
            self._with_place(nullify_invalid_coordinates(df)), df.columns
        )

    def annotate_or_first(self, df: DataFrame) -> DataFrame:
        """Like `annotate`, but rows without a valid position default to the lowest zone id, with a null distance."""
        default_place = (
            self.places.orderBy("id").take(1)
            if self._short_list is None
            else self._short_list[:1]
        )
        if not default_place:
            return self.match(df)
        with_place = self._with_place(nullify_invalid_coordinates(df))
        return self._unpack(
            with_place.withColumn(
                "place", F.coalesce("place", self._literal(default_place)[0])
            ),
            df.columns,
        )

    def _unpack(self, df: DataFrame, columns: list[str]) -> DataFrame:
        with_distance = df.withColumn(
            "distance", haversine_km("lat", "lon", "place.lat", "place.lon")
        )
        detail_exprs = [f"place.{name} AS {name}" for name in self._details]
        return with_distance.selectExpr(
            *[f"`{name}`" for name in columns],
            "place.id AS zone_id",
            *detail_exprs,
            "distance",
        )

    def _with_place(self, df: DataFrame) -> DataFrame:
        if self._short_list is None:
            return self._with_searched_place(df)
        # Squared distances keep their precision near a centre, where dot products are all close to 1.
        vectors = [unit_vector(place.lat, place.lon) for place in self._short_list]
        distance_columns = [f"square_{index}" for index in range(len(vectors))]
        squared_distances = [
            " + ".join(
                f"pow({axis} - {value!r}D, 2D)" for axis, value in zip("xyz", vector)
            )
            for vector in vectors
        ]
        min_squared_distance = (
            f"array_min(array({', '.join([*squared_distances, '4D'])}))"
        )
        tie_threshold = f"pow(sqrt({min_squared_distance}) + {TIE_TOLERANCE_KM / EARTH_RADIUS_KM!r}D, 2D)"
        when_clauses = " ".join(
            f"WHEN {name} <= tied THEN {index}"
            for index, name in enumerate(distance_columns)
        )
        return (
            df.select("*", *to_cartesian())
            # Non-nullable columns need no null checks, which halves the generated code.
            .selectExpr(
                "* EXCEPT (x, y, z)",
                *[f"coalesce({axis}, 0D) AS {axis}" for axis in "xyz"],
            )
            # Each squared distance appears twice in this projection, so subexpression elimination
            # compiles it once, into its own small method.
            .selectExpr(
                "*",
                *[
                    f"{expr} AS {name}"
                    for name, expr in zip(distance_columns, squared_distances)
                ],
                f"{tie_threshold} AS tied",
            )
            .withColumn(
                "place_index",
                evaluate_once(
                    F.expr(f"CASE WHEN lat IS NULL THEN -1 {when_clauses} END")
                ),
            )
            .withColumn("place", F.get(self._literal(self._short_list), "place_index"))
        )

    def _with_searched_place(self, df: DataFrame) -> DataFrame:
        positions = materialize(
            df.filter("lat IS NOT NULL").select("lat", "lon").distinct(), "positions"
        )
        places = self.places.selectExpr("id AS place_id", "struct(*) AS place")
        nearest = (
            with_nearest_place(positions, self.places)
            .join(places, "place_id")
            .select("lat", "lon", "place")
        )
        for name in (name for name, dtype in df.dtypes if dtype == "string"):
            df = df.withMetadata(name, {TOO_LARGE_TO_BROADCAST: True})
        return lookup_join(df, nearest, ["lat", "lon"], "left")

    def _literal(self, places: list[Row]) -> Column:
        places_json = json.dumps(
            [place.asDict(recursive=True) for place in places], default=str
        )
        return F.from_json(F.lit(places_json), ArrayType(self.places.schema))


def nullify_invalid_coordinates(df: DataFrame) -> DataFrame:
    """Set both `lat` and `lon` to null where they do not form a valid position."""
    is_valid = is_valid_position()
    return df.withColumns(
        {name: F.when(is_valid, F.col(name)) for name in ("lat", "lon")}
    )
