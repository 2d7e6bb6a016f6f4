"""Performance settings read from the Spark session. They affect how work is partitioned, never the results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer option that can be set like any other Spark configuration property."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum number of places inlined into an expression; longer lists are searched with joins.
INLINE_PLACES = Setting("spark.waypost.inlinePlaces", 64)

# Maximum rows in a broadcast lookup table; larger tables use a shuffle join.
BROADCAST_ROWS = Setting("spark.waypost.broadcastRows", 500_000)

# Maximum rows per key, such as an account's events or a hub's edges, processed by a single task.
KEY_ROWS = Setting("spark.waypost.keyRows", 250_000)

# Maximum points per grid cell for pairwise neighbour comparison; cells with more are treated as dense.
CROWD_POINTS = Setting("spark.waypost.crowdPoints", 100)

# Maximum targets per task in a nearest-neighbour search before the task's tile is split.
TILE_TARGETS = Setting("spark.waypost.tileTargets", 50_000)

# Maximum rows per side of a join key that a single task pairs before the key is split into blocks.
BLOCK_ROWS = Setting("spark.waypost.blockRows", 1_000)

# Cost of one grid cell comparison in a spatial search, measured in point comparisons.
CELL_COST = Setting("spark.waypost.cellCost", 16)

# Number of delta versions of a keyed table before the next version is compacted into a full snapshot.
COMPACT_AFTER = Setting("spark.waypost.compactAfter", 16)

# Maximum size of a set, such as one user's channels, that is handled as an array and exploded into pairs.
SMALL_SET = Setting("spark.waypost.smallSet", 100)

# Maximum degree of a vertex that a path search traverses; higher-degree vertices are searched separately.
HUB_DEGREE = Setting("spark.waypost.hubDegree", 200)
