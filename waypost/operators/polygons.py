"""Point-in-polygon join using ray casting.

A point is inside a ring if an eastward ray from it crosses an odd number of edges. The ray can only
cross edges at the point's latitude, so edges are indexed by narrow latitude bands. Within each
edge-free interval of a band (the `clearing` column), all points have the same result. Most points
need only an interval lookup, and only those near a boundary are tested against their band's edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.columns import aliased_exprs
from waypost.operators.joins import broadcast_if_small
from waypost.storage.scratch import materialize_measured

_BANDS_PER_DEGREE = 16

# Margin between an edge-free interval and any edge, to allow for floating-point error.
_TOLERANCE_DEGREES = 1e-9

# Positive if the point lies to the left of edge e, zero if it is collinear with the edge.
_CROSS_PRODUCT_SQL = (
    "((e.lon1 - e.lon0) * (lat - e.lat0) - (lon - e.lon0) * (e.lat1 - e.lat0))"
)
_RAY_CROSSES_EDGE_SQL = f"(e.lat0 > lat) != (e.lat1 > lat) AND ({_CROSS_PRODUCT_SQL} > 0) = (e.lat1 > e.lat0)"
_POINT_ON_EDGE_SQL = f"(lon - e.lon0) * (lon - e.lon1) <= 0 AND (lat - e.lat0) * (lat - e.lat1) <= 0 AND {_CROSS_PRODUCT_SQL} = 0"
_CONTAINS_POINT_SQL = (
    "lon >= a.west AND lon <= a.east"
    f" AND (aggregate(a.edges, false, (inside, e) -> inside != ({_RAY_CROSSES_EDGE_SQL})) OR exists(a.edges, e -> {_POINT_ON_EDGE_SQL}))"
)
_FIRST_ENCLOSING_AREA_SQL = f"get(filter(areas, a -> {_CONTAINS_POINT_SQL}), 0).area"


def with_enclosing_area(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Add the columns of the area that contains each point, or nulls if none does; ties go to the lowest `area_id`.

    Points must have valid coordinates. An area's `ring` is a closed polygon with straight edges in
    the lon/lat plane, and includes its boundary. Rings with fewer than three vertices, or with a
    null or non-finite vertex, are ignored.
    """
    bands, metrics = materialize_measured(
        _build_band_index(areas), "area-bands", edges="coalesce(sum(edge_count), 0)"
    )
    in_edge_free_interval = F.expr(
        "point_band = clearing.band AND lon > clearing.west AND lon < clearing.east"
    )
    near_boundary = F.expr(
        "point_band = band AND clearing IS NULL AND lon >= band_west AND lon <= band_east"
    )
    return (
        points.selectExpr("*", f"{_band_id_sql('lat')} AS point_band")
        .join(
            broadcast_if_small(_find_edge_free_intervals(bands), metrics["edges"]),
            in_edge_free_interval,
            "left",
        )
        .join(broadcast_if_small(bands, metrics["edges"]), near_boundary, "left")
        .selectExpr(
            "*", f"coalesce(clearing.area, {_FIRST_ENCLOSING_AREA_SQL}) AS area"
        )
        .selectExpr(*[f"`{name}`" for name in points.columns], "area.*")
    )


def _band_id_sql(lat: str) -> str:
    return f"floor(greatest(-90D, least(90D, {lat})) * {_BANDS_PER_DEGREE})"


def _build_band_index(areas: DataFrame) -> DataFrame:
    """Return one row per band listing its areas by id, each with its edges in that band and their longitude range."""
    attribute_columns = [
        name for name in areas.columns if name not in ("area_id", "ring")
    ]
    is_finite = "coalesce(abs(corner.lat) < double('inf') AND abs(corner.lon) < double('inf'), false)"
    edge_struct = (
        "named_struct('lat0', a.lat, 'lon0', a.lon, 'lat1', b.lat, 'lon1', b.lon)"
    )
    edges = areas.filter(
        f"size(ring) >= 3 AND forall(ring, corner -> {is_finite})"
    ).selectExpr(
        f"struct({', '.join(['area_id', *attribute_columns])}) AS area",
        f"explode(zip_with(ring, slice(ring, 2, size(ring)) || slice(ring, 1, 1), (a, b) -> {edge_struct})) AS e",
    )
    band_ids = f"sequence({_band_id_sql('least(e.lat0, e.lat1)')}, {_band_id_sql('greatest(e.lat0, e.lat1)')})"
    return (
        edges.selectExpr("*", f"explode({band_ids}) AS band")
        .repartition("band")
        .groupBy("band", "area")
        .agg(
            *aliased_exprs(
                west="min(least(e.lon0, e.lon1))",
                east="max(greatest(e.lon0, e.lon1))",
                edges="collect_list(e)",
            )
        )
        .groupBy("band")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(area, west, east, edges))) AS areas"
            ),
            *aliased_exprs(
                band_west="min(west)",
                band_east="max(east)",
                edge_count="sum(size(edges))",
            ),
        )
    )


def _find_edge_free_intervals(bands: DataFrame) -> DataFrame:
    """Return a `clearing` struct (band, west, east, area) for each longitude interval between a band's edges."""
    clipped_lons = f"{_clipped_lon_sql(rim=0)}, {_clipped_lon_sql(rim=1)}"
    extents = bands.selectExpr("band", "inline(flatten(areas.edges))").selectExpr(
        "band",
        f"least({clipped_lons}) - {_TOLERANCE_DEGREES} AS low",
        f"greatest({clipped_lons}) + {_TOLERANCE_DEGREES} AS high",
    )
    window = "PARTITION BY band ORDER BY low"
    gaps = extents.selectExpr(
        "band",
        f"max(high) OVER ({window}) AS west",
        f"lead(low) OVER ({window}) AS east",
    )
    midpoints = gaps.filter("west < east").selectExpr(
        "*",
        f"least((band + 0.5D) / {_BANDS_PER_DEGREE}, 90D) AS lat",
        "(west + east) / 2 AS lon",
    )
    return midpoints.join(bands, "band").selectExpr(
        f"struct(band, west, east, {_FIRST_ENCLOSING_AREA_SQL} AS area) AS clearing"
    )


def _clipped_lon_sql(rim: int) -> str:
    """Return SQL for an edge's endpoint longitude when clipped to its band's southern (0) or northern (1) boundary."""
    fraction = f"coalesce(try_divide((band + {rim}) / {_BANDS_PER_DEGREE} - lat0, lat1 - lat0), {rim})"
    return f"lon0 + (lon1 - lon0) * greatest(0, least(1, {fraction}))"
