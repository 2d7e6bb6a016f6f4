"""A 3D Cartesian grid whose cell ids are the join keys for spatial searches.

Positions are converted to x, y and z in km, so cells are uniform and neither the poles nor the
antimeridian need special handling. Chord distance is monotonic in great-circle distance, so
bounds on chord distance are safe for pruning.

A search first compares cells by the bounding boxes of their points. If a cell pair has too many
points to compare, both cells are subdivided and compared again, so the grid resolution adapts
to the local point density.
"""

import itertools
import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from waypost.functions.columns import aliased_exprs, suffix_columns
from waypost.functions.geo import EARTH_RADIUS_KM, to_cartesian
from waypost.operators.joins import balanced_join
from waypost.settings import CELL_COST
from waypost.storage.scratch import materialize_measured

AXES = "xyz"

# Added to bounds before pruning to allow for floating-point error.
TOLERANCE_KM = 1e-7

# A cell id packs three signed indices of this many bits, which limits how small a cell can be.
_AXIS_BITS = 21
_STRIDES = (1 << 2 * _AXIS_BITS, 1 << _AXIS_BITS, 1)
MIN_CELL_SIZE_KM = 0.0065

# Each split divides the cell size by this power of two. The Earth's surface intersects about factor**2 child cells.
_SPLIT_FACTOR = 4

_RADII_PER_REGION = 3

# Lower and upper bounds on the squared distance between a point in the left cell and one in the right cell.
_MIN_SQUARED_DISTANCE_SQL = " + ".join(
    f"pow(greatest({a}0_left - {a}1_right, {a}0_right - {a}1_left, 0D), 2)"
    for a in AXES
)
_MAX_SQUARED_DISTANCE_SQL = " + ".join(
    f"pow(greatest({a}1_left - {a}0_right, {a}1_right - {a}0_left), 2)" for a in AXES
)

# Euclidean distance between the left and right points of a pair.
CHORD_LENGTH_SQL = (
    "sqrt("
    + " + ".join(f"({a}_left - {a}_right) * ({a}_left - {a}_right)" for a in AXES)
    + ")"
)


def with_xyz(rows: DataFrame) -> DataFrame:
    """Add x, y and z in km to rows with `lat` and `lon`."""
    return rows.select("*", *to_cartesian(radius=EARTH_RADIUS_KM))


def cell_id_sql(cell_size_km: float, corner: str = "") -> str:
    """Return SQL for the cell id of (x, y, z), or of the bounding box corner with column suffix `corner`."""
    return _pack_cell_indices(
        [f"floor({axis}{corner} / {cell_size_km!r}D)" for axis in AXES]
    )


def explode_nearby_cells(
    points: DataFrame, cell_size_km: float, chord_km: float
) -> DataFrame:
    """Explode each point into one row per `cell` that may contain a position within chord distance `chord_km`."""
    curvature_km = chord_km**2 / (2 * EARTH_RADIUS_KM) + TOLERANCE_KM

    def axis_bounds_sql(axis: str) -> tuple[str, str]:
        # The search circle lies on the surface, so its extent is smaller along axes closer to the surface normal.
        projection_factor = (
            "sqrt("
            + " + ".join(f"{a} * {a}" for a in AXES if a != axis)
            + f") / {EARTH_RADIUS_KM}D"
        )
        half_width = f"({chord_km!r}D * {projection_factor} + {curvature_km!r}D)"
        return f"{axis} - {half_width}", f"{axis} + {half_width}"

    return _explode_bbox_cells(points, axis_bounds_sql, cell_size_km, "cell")


def _explode_bbox_cells(
    rows: DataFrame,
    extent: Callable[[str], tuple[str, str]],
    cell_size_km: float,
    name: str,
) -> DataFrame:
    """Explode each row into one row per cell that intersects its bounding box, with the cell id in column `name`.

    `extent` returns SQL for the box's lower and upper bounds on a given axis.
    """
    indexed = rows
    for axis in AXES:
        min_index, max_index = (
            f"floor(({bound}) / {cell_size_km!r}D)" for bound in extent(axis)
        )
        indexed = indexed.selectExpr(
            "*", f"explode(sequence({min_index}, {max_index})) AS index_{axis}"
        )
    cell_id = _pack_cell_indices([f"index_{axis}" for axis in AXES])
    return indexed.selectExpr(*rows.columns, f"{cell_id} AS {name}")


def _pack_cell_indices(indices: list[str]) -> str:
    return " + ".join(
        f"{index} * {stride}L" for index, stride in zip(indices, _STRIDES)
    )


class CellSearch:
    """A hierarchical grid search over two point tables. Both need x, y, z and `weight` and should be cheap to scan.

    The search produces cell pairs. Each pair has a `level` and, for each side (suffix `_left` or
    `_right`), the `cell`, its top-level ancestor (`root`), its number of `points` and their total
    `weight`. `gap` and `span` are lower and upper bounds on the chord distance between the sides.
    `is_divisible` is true if the cells can be subdivided, and `pays_to_split` if that is also cheaper
    than comparing their points. Points are paired only if they match on the join keys `on`.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        cell_size_km: float,
        on: Sequence[str] = (),
    ):
        self.left = left
        self.right = right
        self.side_km = cell_size_km
        self.on = on
        self._settled_levels: list[int] = []

    def neighbouring_pairs(self, max_distance_km: float) -> DataFrame:
        """Return top-level pairs of non-empty cells whose `gap` is at most `max_distance_km`.

        The distance should span only a few cells. The join key is a region with a fixed number
        of cells, so the join stays balanced regardless of point density.
        """
        region_size_km = self.side_km * 2 ** math.ceil(
            math.log2(_RADII_PER_REGION * max_distance_km / self.side_km)
        )
        left = _explode_bbox_cells(
            self._cells(self.left, 0),
            lambda a: (f"{a}0 - {max_distance_km}D", f"{a}1 + {max_distance_km}D"),
            region_size_km,
            "district",
        )
        right = self._cells(self.right, 0).selectExpr(
            "*", f"{cell_id_sql(region_size_km, corner='0')} AS district"
        )
        join_keys = [*self.on, "district"]
        pairs = suffix_columns(left, "left", join_keys).join(
            suffix_columns(right, "right", join_keys), join_keys
        )
        return self._measure(pairs, 0).filter(f"gap <= {max_distance_km}D")

    def descend(
        self, pairs: DataFrame, prune_and_flag: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Subdivide cell pairs level by level and return the leaf pairs, which need no further splitting.

        `prune_and_flag` drops irrelevant pairs and adds the boolean column `split` to the rest.
        It may set `split` only where `is_divisible` is true.
        """
        leaf_pairs = []
        for level in itertools.count():
            flagged_pairs, counts = materialize_measured(
                prune_and_flag(pairs),
                "cell-pairs",
                split="count_if(split)",
                settled="count_if(NOT split)",
            )
            if counts["settled"] or not counts["split"]:
                self._settled_levels.append(level)
                leaf_pairs.append(flagged_pairs.filter("NOT split"))
            if not counts["split"]:
                return reduce(DataFrame.union, leaf_pairs)
            parents = flagged_pairs.filter("split").selectExpr(
                "cell_left AS parent_left", "cell_right AS parent_right"
            )
            children = parents.join(
                suffix_columns(self._cells(self.right, level + 1), "right"),
                "parent_right",
            ).join(
                suffix_columns(self._cells(self.left, level + 1), "left"), "parent_left"
            )
            pairs = self._measure(children, level + 1)

    def members(self, points: DataFrame) -> DataFrame:
        """Return each point with its `cell` at every `level` where `descend` produced leaf pairs."""
        cell_structs = ", ".join(
            f"struct({level}, {self._cell(level)})" for level in self._settled_levels
        )
        return points.selectExpr("*", f"inline(array({cell_structs})) AS (level, cell)")

    def point_pairs(self, pairs: DataFrame) -> DataFrame:
        """Expand leaf cell pairs into point pairs."""
        candidates = pairs.select("level", "cell_left", "cell_right").join(
            suffix_columns(self.members(self.right), "right", ["level"]),
            ["level", "cell_right"],
        )
        return balanced_join(
            suffix_columns(self.members(self.left), "left", ["level"]),
            candidates,
            ["level", "cell_left"],
        )

    def _side(self, level: int) -> float:
        return self.side_km / _SPLIT_FACTOR**level

    def _cell(self, level: int) -> str:
        cell_id = cell_id_sql(self._side(level))
        return (
            f"struct({', '.join(self.on)}, {cell_id} AS cube_id)"
            if self.on
            else cell_id
        )

    def _cells(self, points: DataFrame, level: int) -> DataFrame:
        group_keys = [
            *self.on,
            *aliased_exprs(
                cell=self._cell(level), parent=self._cell(level - 1), root=self._cell(0)
            ),
        ]
        bbox_aggs = {
            f"{a}{corner}": f"{agg_func}({a})"
            for a in AXES
            for corner, agg_func in enumerate(("min", "max"))
        }
        return points.groupBy(*group_keys).agg(
            *aliased_exprs(points="count(*)", weight="sum(weight)", **bbox_aggs)
        )

    def _measure(self, pairs: DataFrame, level: int) -> DataFrame:
        children_per_cell = _SPLIT_FACTOR**2
        is_divisible = self._side(level + 1) >= MIN_CELL_SIZE_KM
        split_cost = f"{CELL_COST.of(pairs.sparkSession)} * least(points_left, {children_per_cell}) * least(points_right, {children_per_cell})"
        cell_columns = [
            f"{name}_{side}"
            for side in ("left", "right")
            for name in ("cell", "root", "points", "weight")
        ]
        return pairs.selectExpr(
            f"{level} AS level",
            *cell_columns,
            f"sqrt({_MIN_SQUARED_DISTANCE_SQL}) AS gap",
            f"sqrt({_MAX_SQUARED_DISTANCE_SQL}) AS span",
            f"{is_divisible} AS is_divisible",
            f"{is_divisible} AND double(points_left) * points_right > {split_cost} AS pays_to_split",
        )
