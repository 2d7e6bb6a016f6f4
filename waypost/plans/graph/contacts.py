"""Connected components, communities, PageRank and hop distances on the user messaging graph.

Two users are *correspondents* if either has messaged the other, and *contacts* if both have.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.dataset import Dataset
from waypost.functions.columns import aliased_exprs
from waypost.operators import graphs
from waypost.operators.joins import lookup_join
from waypost.operators.zone_map import ZoneMap
from waypost.plans.selections import filter_messages
from waypost.plans.social import (
    PAIR_KEYS,
    Neighbourhood,
    filter_addressed_messages,
    get_messaged_pairs,
    positions,
)
from waypost.storage.scratch import materialize


def get_messaging_users(events: DataFrame) -> DataFrame:
    """Return the `id` of each distinct user who sent or received a message."""
    participants = filter_messages(events).selectExpr(
        "explode(array(message_from, message_to)) AS id"
    )
    return participants.filter("id IS NOT NULL").distinct()


def _build_message_edges(events: DataFrame) -> DataFrame:
    non_self_messages = filter_addressed_messages(events).filter(
        "message_from != message_to"
    )
    return non_self_messages.selectExpr("message_from AS src", "message_to AS dst")


def build_contact_pairs(events: DataFrame) -> DataFrame:
    """Materialize and return the contact pairs, with src < dst."""
    pairs = _build_message_edges(events).groupBy(
        *aliased_exprs(low="least(src, dst)", high="greatest(src, dst)")
    )
    mutual_pairs = pairs.agg(
        F.expr("bool_or(src < dst) AND bool_or(src > dst) AS is_mutual")
    ).filter("is_mutual")
    return materialize(mutual_pairs.selectExpr("low AS src", "high AS dst"), "contacts")


def find_contact_components(events: DataFrame) -> DataFrame:
    """Return each messaging user with the minimum id and size of their connected component in the contact graph."""
    members = materialize(
        graphs.connected_components(build_contact_pairs(events)), "components"
    )
    component_stats = members.groupBy("component").agg(
        *aliased_exprs(circle_id="min(id)", circle_size="count(*)")
    )
    connected_users = lookup_join(members, component_stats, ["component"])
    all_users = get_messaging_users(events).join(connected_users, "id", "left")
    return all_users.selectExpr(
        "id AS user_id",
        "coalesce(circle_id, id) AS circle_id",
        "coalesce(circle_size, 1) AS circle_size",
    )


def find_communities(events: DataFrame, steps: int = 10) -> DataFrame:
    """Assign users with contacts to communities by label propagation and count their intra-community contacts."""
    contacts = graphs.symmetrize_edges(build_contact_pairs(events))
    labels = graphs.propagate_labels(contacts, steps)
    community_sizes = labels.groupBy("label").agg(F.expr("count(*) AS community_size"))
    user_count = labels.count()
    labelled_edges = lookup_join(
        contacts, labels.toDF("src", "label"), ["src"], size=user_count
    )
    intra_community = lookup_join(
        labelled_edges,
        labels.toDF("dst", "label"),
        ["dst", "label"],
        "left_semi",
        user_count,
    )
    intra_community = intra_community.groupBy(F.expr("src AS id")).count()
    members = lookup_join(labels, community_sizes, ["label"]).join(
        intra_community, "id", "left"
    )
    return members.selectExpr(
        "id AS user_id",
        "label AS community_id",
        "community_size",
        "coalesce(count, 0) AS inside_contacts",
    )


def rank_influence(
    events: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the in-degree (distinct senders) and PageRank of each user who messaged or was messaged by another."""
    edges = materialize(_build_message_edges(events).distinct(), "letters")
    return graphs.page_rank(edges, steps, damping).toDF(
        "user_id", "writers", "influence"
    )


def compute_degrees_of_separation(events: DataFrame, max_degree: int = 4) -> DataFrame:
    """Return each suggested pair with its shortest path length in the contact graph, or null beyond `max_degree`."""
    pairs = materialize(
        Neighbourhood.of(events).suggested_pairs().select(*PAIR_KEYS), "suggested-pairs"
    )
    hops = graphs.compute_hop_distances(
        pairs.toDF("src", "dst"),
        graphs.symmetrize_edges(build_contact_pairs(events)),
        max_degree,
    )
    return pairs.join(hops.toDF(*PAIR_KEYS, "degree"), PAIR_KEYS, "left")


def infer_zones(events: DataFrame, zones: ZoneMap) -> DataFrame:
    """Infer zones for users without a position by propagating the most common zone among their correspondents.

    `round_no` is the hop distance to the nearest user with a position, and `votes` is the number of
    correspondents supporting the chosen zone. Unreachable users get nulls.
    """
    seeds = materialize(
        zones.match(positions(events)).selectExpr("user_id AS id", "zone_id AS label"),
        "seeds",
    )
    labels = graphs.propagate_seed_labels(
        graphs.symmetrize_edges(get_messaged_pairs(events).toDF("src", "dst")), seeds
    )
    all_users = get_messaging_users(events).join(labels, "id", "left")
    return all_users.selectExpr(
        "id AS user_id", "label AS zone_id", "step AS round_no", "votes"
    )


def contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the contact graph to identify isolated users and groups."""
    return find_contact_components(Dataset(spark, data_dir).events())


def contact_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the contact graph, whose members are candidates for friend suggestions."""
    return find_communities(Dataset(spark, data_dir).events())


def user_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the messaging graph to find users who are messaged by well-connected users."""
    return rank_influence(Dataset(spark, data_dir).events())


def friend_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degrees of separation of each suggested pair, for a 'friend of a friend' badge."""
    return compute_degrees_of_separation(Dataset(spark, data_dir).events())


def infer_zone_from_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a zone for users who never share a position, by plurality vote of their correspondents."""
    dataset = Dataset(spark, data_dir)
    return infer_zones(dataset.events(), dataset.zones())
