"""Intersections and similarity of sets that are stored as distinct (owner, item) rows.

Small sets are collected into arrays. Large sets stay as rows and are never expanded into item
pairs, which avoids row explosion on skewed owners and skewed items. All results are exact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.functions.columns import suffix_columns
from waypost.operators.extremes import top_n_per_key
from waypost.operators.joins import balanced_join, lookup_join
from waypost.operators.sequences import Sequences
from waypost.settings import SMALL_SET
from waypost.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_measured,
)

_CANDIDATE_COLUMNS = ("owner_left", "owner_right", "size_left", "size_right")


def find_shared_items(
    pairs: DataFrame, owner_columns: Sequence[str], sets: DataFrame
) -> DataFrame:
    """Return one row per shared item for each pair of owners in the two `owner_columns`.

    Only the smaller set of each pair is expanded; its items are looked up in the larger one.
    Additional columns of `sets` appear twice, with the suffixes `_small` and `_large`.
    """
    first, second = owner_columns
    sizes, owner_count = materialize_with_count(
        sets.groupBy("owner").count(), "set-sizes"
    )
    with_first_size = lookup_join(
        pairs, sizes.toDF(first, "first_size"), [first], size=owner_count
    )
    ordered_pairs = lookup_join(
        with_first_size, sizes.toDF(second, "second_size"), [second], size=owner_count
    ).selectExpr(
        *pairs.columns,
        f"if(first_size <= second_size, {first}, {second}) AS owner_small",
        f"if(first_size <= second_size, {second}, {first}) AS owner_large",
    )
    small_set_items = ordered_pairs.join(
        suffix_columns(sets, "small", ["item"]), "owner_small"
    )
    return small_set_items.join(
        suffix_columns(sets, "large", ["item"]), ["owner_large", "item"]
    ).drop("owner_small", "owner_large")


def find_similar_sets(sets: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Find all pairs of sets with at least `min_size` items each and Jaccard similarity >= `threshold`.

    Returns (owner_left, owner_right, shared, jaccard) with owner_left < owner_right. Uses prefix
    filtering: with items sorted by ascending frequency, similar sets must overlap in their prefixes,
    so the frequent items at the end generate no candidate pairs.
    """
    if not 0 < threshold <= 1 or 2 * min_size * threshold <= 1 + threshold:
        raise ValueError(
            "threshold and min_size must require at least two shared items"
        )
    limit = SMALL_SET.of(sets.sparkSession)
    sizes = (
        sets.groupBy("owner")
        .agg(F.expr("count(*) AS size"))
        .filter(f"size >= {min_size}")
    )
    sizes, metrics = materialize_measured(
        sizes, "set-sizes", most="max(size)", owners="count(*)"
    )
    frequencies = sets.groupBy("item").agg(F.expr("count(*) AS popularity"))
    set_items = lookup_join(
        lookup_join(sets, frequencies, ["item"]),
        sizes,
        ["owner"],
        size=metrics["owners"],
    )

    # Maximum number of items outside the intersection for the larger (left) and smaller (right) set of a similar pair.
    overlap_ratio = threshold / (1 + threshold)
    max_unshared = {
        "left": f"size - ceil({overlap_ratio}D * (size + greatest({min_size}, size * {threshold}D)) - 1e-9)",
        "right": f"size - ceil({overlap_ratio}D * 2 * size - 1e-9)",
    }
    right_is_smaller = "(size_right, owner_right) < (size_left, owner_left)"
    size_filter = (
        f"{right_is_smaller} AND size_right >= {threshold}D * size_left - 1e-9"
    )

    overlaps = _count_small_set_overlaps(
        set_items.filter(f"size <= {limit}"), max_unshared, size_filter
    )
    if (metrics["most"] or 0) > limit:
        large_sets = materialize(
            set_items.filter(f"size >= {limit * threshold}"), "large-sets"
        )
        overlaps = overlaps.union(
            _count_large_set_overlaps(
                large_sets, max_unshared, f"{size_filter} AND size_left > {limit}"
            )
        )
    scored = overlaps.selectExpr(
        "least(owner_left, owner_right) AS owner_left",
        "greatest(owner_left, owner_right) AS owner_right",
        "shared",
        "shared / (size_left + size_right - shared) AS jaccard",
    )
    return scored.filter(f"jaccard >= {threshold}D").distinct()


def _count_small_set_overlaps(
    set_items: DataFrame, max_unshared: dict[str, str], size_filter: str
) -> DataFrame:
    """Count shared items for candidates joined on two prefix items, a far more selective join key than one."""
    items_by_frequency = F.expr(
        "sort_array(collect_list(struct(popularity, item))).item AS items"
    )
    arrays = materialize(
        set_items.groupBy("owner", "size").agg(items_by_frequency), "small-sets"
    )
    join_keys = ["item", "other"]
    left, right = (
        suffix_columns(
            explode_item_pairs(
                arrays, f"slice(items, 1, int({max_unshared[side]}) + 2)"
            ),
            side,
            join_keys,
        )
        for side in max_unshared
    )
    candidates = balanced_join(left, right, join_keys).filter(size_filter)
    return candidates.selectExpr(
        *_CANDIDATE_COLUMNS,
        "bigint(size(array_intersect(items_left, items_right))) AS shared",
    )


def _count_large_set_overlaps(
    set_items: DataFrame, max_unshared: dict[str, str], size_filter: str
) -> DataFrame:
    sequences = Sequences.fit(set_items, "owner", ["popularity", "item"])
    ranked_items = materialize(
        sequences.scan(sequences.spread(set_items), running={"place": "1"}),
        "ranked-items",
    )
    left, right = (
        suffix_columns(
            ranked_items.filter(f"place <= {max_unshared[side]} + 1").select(
                "item", "owner", "size"
            ),
            side,
            ["item"],
        )
        for side in max_unshared
    )
    candidates = (
        balanced_join(left, right, ["item"])
        .filter(size_filter)
        .select(*_CANDIDATE_COLUMNS)
        .distinct()
    )
    shared_items = find_shared_items(
        candidates, _CANDIDATE_COLUMNS[:2], set_items.select("owner", "item")
    )
    return shared_items.groupBy(*_CANDIDATE_COLUMNS).agg(F.expr("count(*) AS shared"))


def explode_item_pairs(df: DataFrame, array_expr: str) -> DataFrame:
    """Explode the short array `array_expr` into one row per element pair, with `item` preceding `other`."""
    return (
        df.selectExpr("*", f"{array_expr} AS paired")
        .selectExpr("*", "posexplode(paired) AS (index, item)")
        .selectExpr(
            *df.columns,
            "item",
            "explode(slice(paired, index + 2, size(paired))) AS other",
        )
    )


class ItemCooccurrence:
    """Counts of shared owners for item pairs in the materialized `sets`.

    Only small sets are expanded into item pairs. For large sets, items with exactly the same
    large-set owners form an equivalence class (`kind`), and the number of shared large-set owners
    (`hoarders`) is computed once per pair of classes.
    """

    def __init__(self, sets: DataFrame):
        large_owners = (
            sets.groupBy("owner")
            .count()
            .filter(f"count > {SMALL_SET.of(sets.sparkSession)}")
            .select("owner")
        )
        large_owners, large_owner_count = materialize_with_count(
            large_owners, "hoarders"
        )
        owner_counts = sets.groupBy("item").agg(F.expr("count(*) AS owners"))
        self._audiences, self.item_count = materialize_with_count(
            owner_counts, "audiences"
        )
        small_sets = lookup_join(
            sets, large_owners, ["owner"], "left_anti", large_owner_count
        )
        arrays = small_sets.groupBy("owner").agg(F.expr("collect_list(item) AS items"))
        pair_counts = (
            explode_item_pairs(arrays, "sort_array(items)")
            .groupBy("item", "other")
            .agg(F.expr("count(*) AS shared"))
        )
        pair_counts = materialize(pair_counts, "item-pairs")
        self._pairs = pair_counts.selectExpr(
            "stack(2, item, other, other, item) AS (item, other)", "shared"
        )
        self._kinds = self._kind_pairs = None
        if large_owner_count:
            self._count_hoarders(
                lookup_join(
                    sets, large_owners, ["owner"], "left_semi", large_owner_count
                )
            )

    def best(self, top_n: int, min_shared: int) -> DataFrame:
        """Return the `top_n` most similar other items for each item, by owner overlap.

        Returns (item, rank, other, shared, jaccard) for pairs with at least `min_shared` owners in
        common, ranked by descending Jaccard similarity, then descending `shared`, then ascending `other`.
        """
        pairs = self._pairs
        if self._kinds is not None:
            pairs = pairs.union(self._hoarded_contenders(top_n, min_shared)).groupBy(
                "item", "other"
            )
            pairs = pairs.agg(F.expr("sum(shared) AS shared"))
        scored = self._score(pairs).filter(f"shared >= {min_shared}")
        top_pairs = top_n_per_key(
            scored, ["item"], "jaccard DESC, shared DESC, other", top_n
        )
        return top_pairs.select("item", "rank", "other", "shared", "jaccard")

    def measure(self, pairs: DataFrame) -> DataFrame:
        """Return (item, other, shared, jaccard) for the given distinct (item, other) pairs."""
        return self._score(
            pairs.join(self._pairs, ["item", "other"], "left").fillna(0, "shared")
        )

    def _count_hoarders(self, large_sets: DataFrame) -> None:
        self._kinds = materialize(
            large_sets.groupBy("item").agg(set_digest("owner").alias("kind")),
            "item-kinds",
        )
        owner_classes = materialize(
            large_sets.join(self._kinds, "item").select("owner", "kind").distinct(),
            "held-kinds",
        )
        class_pairs = balanced_join(
            owner_classes, owner_classes.toDF("owner", "other_kind"), ["owner"]
        ).groupBy("kind", "other_kind")
        self._kind_pairs = materialize(
            class_pairs.agg(F.expr("count(*) AS hoarders")), "kind-pairs"
        )

    def _hoarded_contenders(self, top_n: int, min_shared: int) -> DataFrame:
        """Return candidate pairs that could reach the top N through large-set owners alone.

        Within an equivalence class, items with fewer owners score higher.
        """
        top_items = top_n_per_key(
            self._kinds.join(self._audiences, "item"),
            ["kind"],
            "owners, item",
            top_n + 1,
        )
        class_candidates = self._kind_pairs.filter(f"hoarders >= {min_shared}").join(
            top_items.selectExpr("kind AS other_kind", "item AS other"), "other_kind"
        )
        candidates = balanced_join(
            self._kinds,
            materialize(class_candidates.select("kind", "other"), "offers"),
            ["kind"],
        )
        return candidates.filter("item != other").selectExpr("item", "other", "0L")

    def _score(self, pairs: DataFrame) -> DataFrame:
        """Add large-set owners to each pair's small-set `shared` count and compute the Jaccard similarity."""
        if self._kinds is not None:
            pairs = (
                pairs.join(self._kinds, "item", "left")
                .join(self._kinds.toDF("other", "other_kind"), "other", "left")
                .join(self._kind_pairs, ["kind", "other_kind"], "left")
                .selectExpr("item", "other", "shared + coalesce(hoarders, 0) AS shared")
            )
        for join_key, count_column in (("other", "other_owners"), ("item", "owners")):
            pairs = lookup_join(
                pairs,
                self._audiences.toDF(join_key, count_column),
                [join_key],
                size=self.item_count,
            )
        return pairs.selectExpr(
            "item",
            "other",
            "shared",
            "shared / (owners + other_owners - shared) AS jaccard",
        )


def set_digest(column: str) -> Column:
    """Aggregate a set of distinct values into an order-independent 128-bit hash."""
    return F.expr(
        f"struct(bit_xor(xxhash64(1, {column})) AS high, bit_xor(xxhash64(2, {column})) AS low)"
    )
