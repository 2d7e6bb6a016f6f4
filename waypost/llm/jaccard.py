"""Exact Jaccard similarity self-join of documents on their word shingle sets.

Sets are compared in *tiles*: bounded batches of sets from one size band. Within a tile, popcounts of
hashed bitmap signatures give an upper bound on each pair's overlap, and sorted arrays are intersected
only for pairs that can reach the threshold. Three lossless filters determine which sets share a tile:

- Identical texts are deduplicated, and shingles unique to one set are counted but not stored.
- Prefix filtering: similar sets share at least one of their rarest shingles (their *prefix*). Each
  prefix shingle is mapped to one of its sets, the *hub*, and the sets of each hub are split into tiles.
- When only components are needed, each set is first compared with its *leader*, the most typical set
  that resembles it. Sets merged this way are not compared with each other again, so a large cluster
  of near-duplicates takes linear time.

Shingles are compared by 64-bit hashes, and whole texts by 128-bit digests.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waypost.functions.columns import aliased_exprs
from waypost.llm.batches import rebatch_by_key
from waypost.llm.columns import text_or_empty
from waypost.llm.shards import COUNT_PACKET_SCHEMA, GlobalHashCounter, shard_count
from waypost.llm.shingle_sets import find_edges_in_tiles, shingle_sets
from waypost.operators.graphs import connected_components
from waypost.operators.joins import balanced_join, lookup_join
from waypost.session import get_shuffle_partitions
from waypost.storage.scratch import (
    materialize,
    materialize_with_count,
    releasing_shuffles,
)

SHARD_BYTES = 4 * 2**20
TILE_SHINGLES = 500_000

# The last six columns are null for a set that shares too few shingles with the corpus to match any other set.
_SET_SCHEMA = (
    "digest binary, set_id bigint, size bigint, "
    "shared bigint, typicality double, sketch array<bigint>, prefix array<bigint>, indexed int, shingles binary"
)
_EDGE_SCHEMA = "src bigint, dst bigint, similarity double"
_SKETCH_SHINGLES = 8
_SET_OVERHEAD_WEIGHT = 256

# An extra tile only replicates the leader, so leader tiles are kept small to balance the load.
_FOLLOWERS_PER_TILE = 32


def similarity_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    shard_bytes: int = SHARD_BYTES,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, component_size) for every row of `docs`.

    Texts are tokenized on ASCII whitespace, with A to Z lowercased. A document's shingles are its distinct
    n-grams of `width` words, or its whole word sequence if that is shorter. Two documents share an edge if
    the Jaccard similarity of their shingle sets is at least `threshold`. `component_id` is the smallest
    `doc_id` in the row's connected component, and `component_size` is the number of rows in that component.

    A null, empty or blank text has no shingles and no edges. Edges depend only on the text, so duplicate
    rows share a component and a duplicate id does not create an edge. Null ids are skipped when choosing
    `component_id`. Other columns are ignored. `shard_bytes` and `tile_shingles` limit memory use per task
    and do not affect the result.
    """
    groups = _SimilarityJoin(
        docs, width, threshold, shard_bytes, tile_shingles
    ).groups()
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each `similarity_groups` component, preserving all columns."""
    groups = _SimilarityJoin(
        docs, width, threshold, SHARD_BYTES, TILE_SHINGLES
    ).groups()
    canonical_keys = groups.where("is_first").select(
        F.struct("doc_id", "digest").alias("identity")
    )
    keyed_docs = docs.select(
        F.struct("doc_id", _text_digest()).alias("identity"),
        F.struct("*").alias("document"),
    )
    # Duplicates are first dropped map-side, and the join reuses the deduplication shuffle.
    return (
        keyed_docs.dropDuplicates(["identity"])
        .join(canonical_keys, "identity", "left_semi")
        .select("document.*")
    )


def similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    shard_bytes: int = SHARD_BYTES,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return (doc_id_left, doc_id_right, similarity) for every `similarity_groups` edge between distinct texts.

    Identical texts are represented by their smallest id. The output is quadratic in the size of a
    near-duplicate cluster, so prefer `similarity_groups` if only the components are needed.
    """
    return _SimilarityJoin(docs, width, threshold, shard_bytes, tile_shingles).pairs()


class _SimilarityJoin:
    """Similarity self-join over the materialized shingle sets of a corpus."""

    def __init__(
        self,
        docs: DataFrame,
        width: int,
        threshold: float,
        shard_bytes: int,
        tile_shingles: int,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1."
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._tile_shingles = tile_shingles
        self._rows = materialize(docs.select("doc_id", _text_digest()), "text-digests")
        with releasing_shuffles(docs.sparkSession):
            self._sets = materialize(
                _distinct_sets(docs, width, self._threshold, shard_bytes),
                "shingle-sets",
            )
        self._candidates = self._sets.where("shared > 0").withColumn(
            "weight", F.col("shared") + _SET_OVERHEAD_WEIGHT
        )

    def groups(self) -> DataFrame:
        """Return each row's component, its text `digest` and an `is_first` flag marking the canonical row."""
        with releasing_shuffles(self._rows.sparkSession):
            leader_merges = self._merges(self._around_leaders())
            hub_merges = self._merges(
                self._around_hubs(_relabel(self._prefixes(), leader_merges))
            )
            texts = self._texts().withColumn("label", F.col("set_id"))
            texts = materialize(
                _relabel(_relabel(texts, leader_merges), hub_merges), "labelled-texts"
            )
            components = texts.groupBy("label").agg(
                *aliased_exprs(
                    first="min(struct(first_id IS NULL, first_id, digest))",
                    rows="sum(copies)",
                )
            )
            texts = balanced_join(
                texts.select("digest", "size", "label"), components, ["label"], "left"
            )
        return balanced_join(self._rows, texts, ["digest"], "left").selectExpr(
            "doc_id",
            "digest",
            "size AS n_shingles",
            "if(size = 0, doc_id, first.first_id) AS component_id",
            "if(size = 0, 1, rows) AS component_size",
            "size = 0 OR (doc_id <=> first.first_id AND digest = first.digest) AS is_first",
        )

    def pairs(self) -> DataFrame:
        edges = materialize(
            self._compare(
                self._around_hubs(self._prefixes()), every_link=True
            ).distinct(),
            "links",
        )
        candidate_texts = self._texts().join(self._candidates, "set_id", "left_semi")
        id_lookup, lookup_size = materialize_with_count(
            candidate_texts.select("set_id", "first_id"), "set-names"
        )
        for endpoint in ("src", "dst"):
            edges = lookup_join(
                edges,
                id_lookup.toDF(endpoint, f"{endpoint}_id"),
                [endpoint],
                size=lookup_size,
            )
        sorted_pairs = edges.selectExpr(
            "array_sort(array(src_id, dst_id)) AS ids", "similarity"
        )
        return sorted_pairs.selectExpr(
            "ids[0] AS doc_id_left", "ids[1] AS doc_id_right", "similarity"
        )

    def _texts(self) -> DataFrame:
        digest_stats = self._rows.groupBy("digest").agg(
            *aliased_exprs(first_id="min(doc_id)", copies="count(*)")
        )
        return digest_stats.join(
            self._sets.select("digest", "set_id", "size"), "digest"
        )

    def _prefixes(self) -> DataFrame:
        return self._candidates.selectExpr(
            "set_id", "set_id AS label", "size", "shared", "weight", "prefix", "indexed"
        )

    def _merges(self, assignments: DataFrame) -> tuple[DataFrame, int] | None:
        """Return the materialized (label, merged_into) mapping and its row count, or None if no tile has an edge."""
        edges, count = materialize_with_count(
            self._compare(assignments, every_link=False).drop("similarity"), "links"
        )
        if not count:
            return None
        return materialize_with_count(
            connected_components(edges).toDF("label", "merged_into"), "merges"
        )

    def _blocks(self, weight_expr: str) -> str:
        return f"int(ceil(({weight_expr}) / {self._tile_shingles}))"

    def _around_leaders(self) -> DataFrame:
        """Return tile assignments that pair each set with its leader.

        Each hash in a set's bottom-k sketch votes for the most typical set with that hash in its sketch.
        The set with the most votes is the leader.
        """
        postings = self._candidates.selectExpr(
            "set_id", "weight", "typicality", "explode(sketch) AS shingle"
        )
        num_blocks_expr = f"greatest({self._blocks('sum(weight)')}, ceil(count(*) / {_FOLLOWERS_PER_TILE}))"
        leaders = postings.groupBy("shingle").agg(
            *aliased_exprs(
                best="max(struct(typicality, set_id))",
                blocks=num_blocks_expr,
                sets="count(*)",
            )
        )
        matches = lookup_join(
            postings.select("set_id", "shingle"),
            leaders.where("sets > 1").drop("sets"),
            ["shingle"],
        )
        votes = matches.repartition("set_id").groupBy("set_id", "best")
        votes = votes.agg(*aliased_exprs(votes="count(*)", blocks="max(blocks)"))
        top_leaders = votes.groupBy("set_id").agg(
            F.expr("max(struct(votes, best, blocks)) AS choice")
        )
        followers = top_leaders.selectExpr(
            "set_id", "choice.best.set_id AS leader", "choice.blocks"
        )
        assignments = followers.where("set_id != leader").selectExpr(
            "xxhash64(leader, pmod(xxhash64(set_id), blocks)) AS tile",
            "stack(2, leader, true, set_id, false) AS (set_id, is_left)",
        )
        return assignments.selectExpr(
            "tile", "set_id", "set_id AS label", "is_left", "is_left AS is_home"
        )

    def _around_hubs(self, prefixes: DataFrame) -> DataFrame:
        """Return tile assignments in which any two similar sets with different labels share a tile.

        For any similar pair, one of the smaller set's first `indexed` prefix shingles is also in the larger
        set's prefix. The smaller set is a *home* member (`is_home`) of that shingle's hub, in its own size
        band. The larger set probes that band, which is at or below its own. It is pruned if its shingles
        from this position on are too few to match even the smallest set that indexes the shingle
        (positional filtering).
        """
        postings = prefixes.selectExpr("*", "posexplode(prefix) AS (place, shingle)")
        postings = postings.drop("prefix").withColumn(
            "is_indexed", F.expr("place < indexed")
        )
        hubs = postings.groupBy("shingle").agg(
            *aliased_exprs(
                hub="min(if(is_indexed, set_id, NULL))",
                smallest="min(if(is_indexed, size, NULL))",
                largest="max(if(is_indexed, size, NULL))",
                is_mixed="min(label) != max(label)",
            )
        )
        numerator, denominator = self._threshold.as_integer_ratio()
        min_match_size = f"((size * {numerator} - 1) DIV {denominator} + 1)"
        positional_filter = f"(shared - place) * {numerator + denominator} >= (size + smallest) * {numerator}"
        members = lookup_join(
            postings,
            hubs.where("hub IS NOT NULL AND is_mixed").drop("is_mixed"),
            ["shingle"],
        )
        members = members.where(
            f"size >= smallest AND {min_match_size} <= largest AND {positional_filter}"
        )
        members = members.groupBy("hub", "set_id", "label", "size", "weight").agg(
            *aliased_exprs(is_indexed="max(is_indexed)")
        )
        banded = members.selectExpr(
            "*",
            f"explode(sequence(length(bin({min_match_size})), length(bin(size)))) AS band",
        )
        is_home = "is_indexed AND band = length(bin(size)) AS is_home"
        return self._tile(
            materialize(
                banded.selectExpr("hub", "band", "set_id", "label", "weight", is_home),
                "bands",
            )
        )

    def _tile(self, members: DataFrame) -> DataFrame:
        """Partition the candidate pairs of each hub and band into tiles.

        Pairs within the highest-weight label, the *core*, are skipped. The rest form two cross products
        (`rectangle`): non-core home members against all members, and core home members against non-core
        members. Each side is hash-partitioned into blocks.
        """
        label_weights = members.groupBy("hub", "band", "label").agg(
            *aliased_exprs(weight="sum(weight)", home="sum(if(is_home, weight, 0))")
        )
        bands = label_weights.groupBy("hub", "band").agg(
            *aliased_exprs(
                core="max(struct(weight, label, home))",
                total="sum(weight)",
                home="sum(home)",
            )
        )
        bands = bands.where("home > 0 AND total > core.weight").selectExpr(
            "hub",
            "band",
            "core.label AS core",
            f"array({self._blocks('home - core.home')}, {self._blocks('core.home')}) AS left_blocks",
            f"array({self._blocks('total')}, {self._blocks('total - core.weight')}) AS right_blocks",
        )
        sides = lookup_join(members, bands, ["hub", "band"]).selectExpr(
            "*",
            """stack(
                4,
                0, true, is_home AND label != core,
                0, false, true,
                1, true, is_home AND label = core,
                1, false, label != core
            ) AS (rectangle, is_left, takes_part)""",
        )
        sides = sides.where("takes_part AND left_blocks[rectangle] > 0").selectExpr(
            "*",
            "int(pmod(xxhash64(set_id), if(is_left, left_blocks, right_blocks)[rectangle])) AS own_block",
            "explode(sequence(0, if(is_left, right_blocks, left_blocks)[rectangle] - 1)) AS other_block",
        )
        # If a band fits in one tile, both cross products share it so that its sets are shuffled only once.
        block_pair_expr = (
            "if(is_left, array(own_block, other_block), array(other_block, own_block))"
        )
        tile_expr = f"xxhash64(hub, band, if(right_blocks[0] = 1, 0, rectangle), {block_pair_expr}) AS tile"
        return sides.selectExpr(tile_expr, "set_id", "label", "is_left", "is_home")

    def _compare(self, assignments: DataFrame, every_link: bool) -> DataFrame:
        """Return edges between the left and right labels in `assignments` (tile, set_id, label, is_left, is_home)."""
        threshold = self._threshold
        schema = to_arrow_schema(StructType.fromDDL(_EDGE_SCHEMA))

        def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tiles in rebatch_by_key(batches, "tile"):
                edges = np.fromiter(
                    find_edges_in_tiles(tiles, threshold, every_link), "i8, i8, f8"
                )
                yield pa.record_batch(
                    [edges[field].copy() for field in edges.dtype.names], schema
                )

        role_aggs = aliased_exprs(
            is_left="max(is_left)", is_right="max(NOT is_left)", is_home="max(is_home)"
        )
        assignments = materialize(
            assignments.groupBy("tile", "set_id", "label").agg(*role_aggs), "seats"
        )
        members = balanced_join(
            assignments,
            self._candidates.select("set_id", "size", "shingles"),
            ["set_id"],
            "left",
        )
        by_tile = members.repartition(
            get_shuffle_partitions(assignments.sparkSession), "tile"
        )
        return by_tile.sortWithinPartitions("tile", "set_id").mapInArrow(
            find_edges, _EDGE_SCHEMA
        )


def _text_digest() -> Column:
    return F.unhex(F.md5(text_or_empty())).alias("digest")


def _relabel(df: DataFrame, merges: tuple[DataFrame, int] | None) -> DataFrame:
    if merges is None:
        return df
    joined = lookup_join(df, merges[0], ["label"], "left", merges[1])
    return joined.withColumn("label", F.coalesce("merged_into", "label")).drop(
        "merged_into"
    )


def _distinct_sets(
    docs: DataFrame, width: int, threshold: Fraction, shard_bytes: int
) -> DataFrame:
    """Build one shingle set row per distinct text, deduplicating map-side before the only shuffle of the texts."""
    hash_counter = GlobalHashCounter(shard_count(docs, shard_bytes))
    shard = (
        F.pmod(F.xxhash64(text_or_empty()), hash_counter.ranges)
        .cast("int")
        .alias("shard")
    )
    shards = (
        docs.groupBy(shard)
        .agg(F.collect_set(text_or_empty()).alias("texts"))
        .groupBy("shard")
    )
    build_records = partial(
        _build_set_records,
        hash_counter,
        width,
        threshold,
        to_arrow_schema(StructType.fromDDL(_SET_SCHEMA)),
    )

    def request_counts(key: tuple, table: pa.Table) -> pa.Table:
        return hash_counter.ask(
            key[0].as_py(), shingle_sets(table["texts"][0].values, width)[0]
        )

    def build_shard_sets(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        return build_records(key[0].as_py(), table["texts"][0].values.sort(), answers)

    counts = hash_counter.answer(
        shards.applyInArrow(request_counts, COUNT_PACKET_SCHEMA)
    )
    return shards.cogroup(counts.groupBy("shard")).applyInArrow(
        build_shard_sets, _SET_SCHEMA
    )


def _build_set_records(
    census: GlobalHashCounter,
    width: int,
    threshold: Fraction,
    schema: pa.Schema,
    shard: int,
    texts: pa.Array,
    answers: pa.Table,
) -> pa.Table:
    all_shingles, offsets = shingle_sets(texts, width)
    all_counts = census.counts(all_shingles, answers)
    records = []
    for text, (start, stop) in zip(
        texts.cast(pa.large_binary()).to_pylist(), pairwise(offsets.tolist())
    ):
        size = stop - start
        is_shared = all_counts[start:stop] > 1
        records.append(
            {
                "digest": hashlib.md5(text).digest(),
                "set_id": (shard << 32) + len(records),
                "size": size,
            }
        )
        num_shared = np.count_nonzero(is_shared)
        if not size or num_shared * threshold.denominator < size * threshold.numerator:
            continue
        shingles = all_shingles[start:stop][is_shared]
        counts = all_counts[start:stop][is_shared]
        rarest_first = shingles[np.argsort(counts, kind="stable")]
        records[-1] |= {
            "shared": num_shared,
            # An original has no shingles that are much rarer than the rest, while an edited copy does.
            "typicality": np.count_nonzero(2 * counts > np.median(counts)) / size,
            "sketch": shingles[:_SKETCH_SHINGLES].view(np.int64),
            "prefix": rarest_first[: num_shared - math.ceil(threshold * size) + 1].view(
                np.int64
            ),
            "indexed": num_shared
            - math.ceil(2 * threshold / (1 + threshold) * size)
            + 1,
            "shingles": shingles.tobytes(),
        }
    return pa.Table.from_pylist(records, schema)
