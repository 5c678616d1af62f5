"""Iterative algorithms on the similarity graph and the bipartite user-item graph.

Each iteration materializes its result, and convergence is checked using row counts only.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from starlode.functions.measures import SimilarityMeasure
from starlode.operators.copies import DuplicateSets
from starlode.operators.pairs import PAIR_COLUMNS, symmetrize_pairs, normalized
from starlode.operators.ratings import RATING_KEYS
from starlode.operators.sets import SetFamily
from starlode.operators.similarity import prefix_candidates, verify
from starlode.operators.skew import MAX_BROADCAST_KEYS, KeyStats, skew_join
from starlode.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)

_PASSES_PER_HASH = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for the endpoints of materialized ``id_a, id_b`` edges.

    Each component is labelled with the id of one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node is merged into its
    neighbour with the lowest hash. A new hash seed shrinks any graph, even a chain, by a constant
    factor, so the number of passes is logarithmic and each is cheaper than the last. Each seed is
    reused for a few passes, which lets a star graph of any size collapse in two.
    """
    contractions = []
    edges = edges.select(*PAIR_COLUMNS)
    n_edges = None
    while n_edges != 0:
        seed = len(contractions) // _PASSES_PER_HASH
        node_hash, other_hash = (
            f"xxhash64({seed}, {name})" for name in ("node", "other")
        )
        hubs = KeyStats.of(
            symmetrize_pairs(edges, "node", "other"),
            "node",
            hub=f"min_by(if({other_hash} < {node_hash}, other, node), least({node_hash}, {other_hash}))",
        )
        contractions.append(hubs.table)
        contracted = previous_edges = edges
        for side in "ab":
            contracted = hubs.keyed(f"id_{side}").attach(
                contracted, f"hub AS hub_{side}"
            )
        edges, n_edges = materialize_with_count(
            normalized(contracted, "hub_a", "hub_b").distinct()
        )
        release(previous_edges)

    release(edges)
    materialized = contractions.pop()
    labels = materialized.selectExpr("node", "hub AS component")
    for contraction in reversed(contractions):
        propagated = skew_join(
            contraction, labels.withColumnRenamed("node", "hub"), "hub", "left"
        )
        labels = materialize(
            propagated.selectExpr("node", "coalesce(component, hub) AS component")
        )
        release(contraction, materialized)
        materialized = labels
    return labels


def similarity_groups(family: SetFamily, measure: SimilarityMeasure) -> DataFrame:
    """Group sets into the connected components of the similarity graph.

    Returns ``owner, group_id, group_size, n_links``. Edges between duplicate sets are counted but
    never enumerated, so the cost stays linear even if a large share of the sets are identical.
    """
    if measure.min_common > 1:
        raise ValueError(
            "groups need a measure under which equal sets are always similar"
        )
    duplicates = DuplicateSets(family)
    unique_sets = duplicates.leaders
    edges = materialize(
        verify(unique_sets, prefix_candidates(unique_sets, measure), measure).select(
            *PAIR_COLUMNS
        )
    )
    duplicate_counts = duplicates.groups.selectExpr("leader AS other", "n_copies")
    neighbor_counts = (
        skew_join(symmetrize_pairs(edges, "leader", "other"), duplicate_counts, "other")
        .groupBy("leader")
        .agg(F.sum("n_copies").alias("n_linked"))
    )
    components = connected_components(edges).withColumnRenamed("node", "leader")
    leaders = materialize(
        duplicates.groups.join(components, "leader", "left")
        .join(neighbor_counts, "leader", "left")
        .selectExpr(
            "leader",
            "n_copies",
            "coalesce(component, leader) AS component",
            "n_copies - 1 + coalesce(n_linked, 0) AS n_links",
        )
    )
    group_stats = KeyStats.of(
        leaders, "component", group_id="min(leader)", group_size="sum(n_copies)"
    )
    owner_groups = duplicates.hand_down(
        group_stats.attach(leaders, "group_id", "group_size")
    )
    return owner_groups.select("owner", "group_id", "group_size", "n_links")


def dense_core(ratings: DataFrame, min_ratings: int) -> DataFrame:
    """Return the k-core: the largest subset where each user and item has ``min_ratings`` or more.

    ``ratings`` must be materialized, with one row per user and item. It is never rewritten: each
    pass looks up the rows of the users or items that just fell below the threshold, and subtracts
    them from the other side's counts.
    """
    edges = ratings.select(*RATING_KEYS)
    stats = dict(zip(RATING_KEYS, KeyStats.of_each(edges, RATING_KEYS)))
    degrees = {key: stats[key].table for key in RATING_KEYS}
    materialized = {}
    below_threshold = f"size < {min_ratings}"
    n_to_prune = stats[RATING_KEYS[0]].n_keys
    for key, other_key in cycle([RATING_KEYS, RATING_KEYS[::-1]]):
        if not n_to_prune:
            break
        pruned_ids = degrees[key].where(below_threshold).select(key)
        if n_to_prune <= MAX_BROADCAST_KEYS:
            pruned_edges = edges.join(broadcast(pruned_ids), key, "left_semi")
        else:
            pruned_edges = stats[key].join(edges, pruned_ids, "left_semi")
        degrees[key] = degrees[key].where(f"NOT {below_threshold}")
        updated_degrees, metrics = materialize_with_metrics(
            degrees[other_key]
            .join(pruned_edges.groupBy(other_key).count(), other_key, "left")
            .selectExpr(other_key, "size - coalesce(count, 0) AS size"),
            n_short=f"count_if({below_threshold})",
        )
        if other_key in materialized:
            release(materialized[other_key])
        degrees[other_key] = materialized[other_key] = updated_degrees
        n_to_prune = metrics["n_short"]

    core = ratings
    for key in RATING_KEYS:
        core = stats[key].join(core, degrees[key], "left_semi")
    return core.select(*ratings.columns)
