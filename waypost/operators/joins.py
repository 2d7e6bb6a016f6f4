"""Joins and row expansions that stay balanced under key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.columns import aliased_exprs
from waypost.session import get_shuffle_partitions
from waypost.settings import BLOCK_ROWS, BROADCAST_ROWS
from waypost.storage.scratch import materialize_with_count, materialize_measured

# Columns with this metadata flag are excluded from the salt hash so they can still be pruned from the scan.
TOO_LARGE_TO_BROADCAST = "bulky"

_SAMPLES_PER_BLOCK = 16
_MAX_BLOCKS_PER_SIDE = 4_096
_MAX_SPLIT_KEYS = 200_000
_COPIES_PER_CHUNK = 10_000
_SEED = 20_240_421


def broadcast_if_small(table: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is within the threshold; otherwise leave the table to a shuffle join."""
    return (
        F.broadcast(table)
        if row_count <= BROADCAST_ROWS.of(table.sparkSession)
        else table
    )


def semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], size: int | None = None
) -> DataFrame:
    """Return the rows of `left` whose key occurs in `right`, using null-safe equality.

    If `right` is materialized, pass its row count as `size`. A small `right` is then broadcast.
    For a large one, a Bloom filter is broadcast to drop most unmatched rows before the shuffle.
    """
    if size is not None and size <= BROADCAST_ROWS.of(left.sparkSession):
        right = F.broadcast(right)
    elif size is not None:
        left = _apply_bloom_filter(left, right, keys)
    return _filter_by_keys(left, right, keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key does not occur in `right`, using null-safe equality."""
    return _filter_by_keys(left, right, keys, "left_anti")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join arbitrarily skewed rows to a lookup table with few rows per key.

    The lookup table is materialized and counted; if it is already materialized, pass its row
    count as `size` to skip that step. Small tables are broadcast and larger ones use `balanced_join`.
    """
    if size is None:
        lookup, size = materialize_with_count(lookup, "lookup")
    if size <= BROADCAST_ROWS.of(rows.sparkSession):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return balanced_join(rows, lookup, keys, how)


def balanced_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a salted inner or left equi-join, so that a task processes at most one block of a skewed key at a time.

    Adaptive query execution detects skew by input bytes, so it misses a key whose few megabytes
    expand into billions of pairs. This join finds such keys by sampling, hashes their rows into
    blocks on each side, and makes every block pair a separate join key. Left, semi and anti joins
    split only the left side. Both inputs are read twice, so pass tables that are cheap to scan.
    """
    skewed_keys = _find_skewed_keys(
        left, right if how == "inner" else right.limit(0), keys
    )
    if skewed_keys.isEmpty():
        return left.join(right, list(keys), how)
    skewed_keys, metrics = materialize_measured(
        skewed_keys, "crowded-keys", work="sum(work)"
    )
    # Keys with a negligible share of the work need no salting, and the rest are few enough to broadcast.
    skewed_keys = skewed_keys.filter(
        F.col("work") >= (metrics["work"] or 0) / _MAX_SPLIT_KEYS
    ).drop("work")
    skewed_keys = F.broadcast(
        skewed_keys.withColumnsRenamed({key: f"__{key}" for key in keys})
    )
    join_condition = F.expr(" AND ".join(f"{key} <=> __{key}" for key in keys))
    salted_keys = [*keys, "__left_block", "__right_block"]

    def add_salt(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        columns = [f"`{name}`" for name in rows.columns]
        hash_columns = ", ".join(
            f"`{field.name}`"
            for field in rows.schema
            if not field.metadata.get(TOO_LARGE_TO_BROADCAST)
        )
        salted = rows.join(skewed_keys, join_condition, "left").selectExpr(
            *columns,
            f"int(pmod(xxhash64({hash_columns}), coalesce(__{side}_blocks, 1))) AS __{side}_block",
            f"explode(sequence(0, coalesce(__{other_side}_blocks, 1) - 1)) AS __{other_side}_block",
        )
        # Only an inner join can fan out its input, so only there must small partitions not be coalesced.
        return (
            salted.repartition(get_shuffle_partitions(rows.sparkSession), *salted_keys)
            if how == "inner"
            else salted
        )

    joined = add_salt(left, "left", "right").join(
        add_salt(right, "right", "left").hint("merge"), salted_keys, how
    )
    return joined.drop("__left_block", "__right_block")


def repeat_rows(rows: DataFrame, count_column: str, max_fanout: int) -> DataFrame:
    """Repeat each row the number of times in `count_column` (at least 1), and drop that column.

    `max_fanout` is an upper bound on the factor by which any task's work grows. If it is high,
    the copies are split into chunks and repartitioned so that different tasks expand them.
    """
    columns = [name for name in rows.columns if name != count_column]
    chunks = rows.selectExpr(
        "*",
        f"explode(sequence(0L, {count_column} - 1, {_COPIES_PER_CHUNK}L)) AS chunk_start",
    )
    if max_fanout > BLOCK_ROWS.of(rows.sparkSession):
        chunks = chunks.repartition(
            get_shuffle_partitions(rows.sparkSession), *columns, "chunk_start"
        )
    chunk_size = f"int(least({count_column} - chunk_start, {_COPIES_PER_CHUNK}))"
    return chunks.selectExpr(
        *columns, f"explode(array_repeat(true, {chunk_size})) AS copy"
    ).drop("copy")


def _filter_by_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.selectExpr(*[f"{key} AS probe_{key}" for key in keys])
    return left.join(
        right_keys, F.expr(" AND ".join(f"{key} <=> probe_{key}" for key in keys)), how
    )


def _apply_bloom_filter(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` whose key occurs in `right`, plus some false positives.

    Each key sets three bits in a single word of the Bloom filter.
    """
    key_hash = f"xxhash64({', '.join(f'cast({key} AS {left.schema[key].dataType.simpleString()})' for key in keys)})"
    word_index = f"pmod(shiftright({key_hash}, 18), {max(BROADCAST_ROWS.of(left.sparkSession), 1)})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = right.groupBy(*aliased_exprs(__word=word_index)).agg(
        *aliased_exprs(__bits=f"bit_or({bit_mask})")
    )
    return left.join(
        F.broadcast(bloom_filter),
        F.expr(f"{word_index} = __word AND (({bit_mask}) & ~__bits) = 0"),
        "left_semi",
    )


def _find_skewed_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return keys whose estimated join output exceeds that of one block pair, with each side's block count."""
    block_rows = BLOCK_ROWS.of(left.sparkSession)
    samples_per_block = min(_SAMPLES_PER_BLOCK, block_rows)
    tagged_keys = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false AS is_left")
    )
    sample_counts = (
        tagged_keys.sample(samples_per_block / block_rows, _SEED)
        .groupBy(*keys)
        .agg(
            *aliased_exprs(
                left_seen="greatest(count_if(is_left), 1)",
                right_seen="greatest(count_if(NOT is_left), 1)",
            )
        )
    )
    block_counts = [
        f"int(least(ceil({side}_seen / {samples_per_block}), {_MAX_BLOCKS_PER_SIDE})) AS __{side}_blocks"
        for side in ("left", "right")
    ]
    return sample_counts.selectExpr(
        *keys, *block_counts, "double(left_seen) * right_seen AS work"
    ).filter(f"work > {samples_per_block**2}")
