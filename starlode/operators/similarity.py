"""Exact set similarity joins.

Every join returns ``id_a, id_b, n_common, similarity`` with ``id_a < id_b``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, least

from starlode.functions.measures import Cosine, Jaccard, SimilarityMeasure
from starlode.functions.sketches import overlap_upper_bound
from starlode.operators.cooccurrence import sum_over_shared_members
from starlode.operators.copies import DuplicateSets
from starlode.operators.pairs import PAIR_COLUMNS, symmetrize_pairs, normalized
from starlode.operators.ranking import top_per_key
from starlode.operators.sets import (
    PROFILE_COLUMNS,
    IncrementalFamily,
    SetFamily,
    prefix_min_remaining,
    min_prefix_matches,
)
from starlode.operators.skew import tiled_self_join
from starlode.operators.top_partners import top_partners
from starlode.scratch import materialize

# Up to this many self-join matches per cell, counting all overlaps is cheaper than a top-k search.
_MATCHES_PER_CELL = 64


def exact_join(family: SetFamily, measure: SimilarityMeasure) -> DataFrame:
    """Return all pairs of sets that meet the similarity threshold."""
    family.both_axes()
    return search(family, measure, lambda sets: prefix_candidates(sets, measure))


def search(
    family: SetFamily,
    measure: SimilarityMeasure,
    candidates: Callable[[SetFamily], DataFrame],
) -> DataFrame:
    """Find similar pairs among ``candidates``, deduplicating sets first if duplicates are common."""
    duplicates = DuplicateSets(family, measure.min_common)
    if not duplicates.are_many:
        return verify(family, candidates(family), measure)
    verified = verify(duplicates.leaders, candidates(duplicates.leaders), measure)
    return duplicates.expand(
        verified.union(duplicates.own_pairs.selectExpr(*PAIR_COLUMNS, "size", "1D"))
    )


def search_incremental(
    family: IncrementalFamily,
    candidates: Callable[[SetFamily], DataFrame],
    score_fn: Callable[[SetFamily, DataFrame], DataFrame],
) -> DataFrame:
    """Score and filter the ``candidates`` that involve a set with new members.

    If duplicate sets are common, only one representative of each group is searched.
    """
    duplicates = DuplicateSets(family)
    if not duplicates.are_many:
        return score_fn(family, candidates(family))
    updated_owners = family.grown.withColumnRenamed("owner", "id_a")
    self_pairs = duplicates.own_pairs.join(updated_owners, "id_a", "left_semi").select(
        *PAIR_COLUMNS
    )
    pairs = materialize(
        candidates(duplicates.leaders).select(*PAIR_COLUMNS).union(self_pairs)
    )
    return duplicates.expand(score_fn(duplicates.leaders, pairs))


def verify(
    family: SetFamily, candidates: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Compute exact scores for the distinct ``candidates`` and keep those that meet the threshold."""
    similar = family.overlaps(candidates).where(measure.accepts())
    return similar.select(
        *PAIR_COLUMNS, "n_common", measure.similarity().alias("similarity")
    )


def could_be_similar(measure: SimilarityMeasure) -> Column:
    """Build a pruning predicate on a pair's sizes and bitmaps that has no false negatives."""
    return overlap_upper_bound() >= measure.needed_overlap()


def prefix_candidates(
    family: SetFamily, measure: SimilarityMeasure, touching: DataFrame | None = None
) -> DataFrame:
    """Generate distinct candidates covering all similar pairs, or all with an ``owner`` in ``touching``.

    Prefix filtering joins sets only on their rarer members (Bayardo, Ma and Srikant, 2007; Xiao et
    al., 2008). The smaller set of a pair must share a larger fraction of its members, so its prefix
    is shorter.
    """
    remaining = col("remaining")
    prefixes = (
        family.ranked_cells(*PROFILE_COLUMNS, min_size=measure.min_common)
        .drop("popularity")
        .where(remaining >= prefix_min_remaining(measure.needed_with_any("size")))
        .withColumn(
            "as_smaller",
            remaining >= prefix_min_remaining(measure.needed_overlap("size", "size")),
        )
    )
    if touching is not None:
        flags = touching.selectExpr("owner", "true AS touched")
        prefixes = family.owners.join(prefixes, flags, "left").fillna(
            {"touched": False}
        )
    matches = tiled_self_join(
        materialize(prefixes),
        "member",
        left="as_smaller",
        either=None if touching is None else "touched",
        largest=family.members.largest,
    )
    match_counts = (
        matches.where("size_a < size_b OR (size_a = size_b AND owner_a < owner_b)")
        .where(could_be_similar(measure))
        .where(
            least("remaining_a", "remaining_b")
            >= prefix_min_remaining(measure.needed_overlap())
        )
        .groupBy("owner_a", "owner_b", measure.needed_overlap().alias("needed"))
        .count()
    )
    candidates = match_counts.where(col("count") >= min_prefix_matches(col("needed")))
    return normalized(candidates, "owner_a", "owner_b")


def score_pairs(
    family: SetFamily, pairs: DataFrame, measure: SimilarityMeasure = Jaccard()
) -> DataFrame:
    """Compute overlap, Jaccard and cosine per distinct pair, treating unknown ids as empty sets."""
    distinct_pairs = materialize(normalized(pairs).distinct())
    overlaps = family.overlaps(distinct_pairs).select(*PAIR_COLUMNS, "n_common")
    pair_stats = family.describe_pairs(distinct_pairs, "size", how="left").join(
        overlaps, PAIR_COLUMNS, "left"
    )
    return pair_stats.fillna(0, ["size_a", "size_b", "n_common"]).select(
        *PAIR_COLUMNS,
        "n_common",
        expr("size_a + size_b - n_common AS n_union"),
        Jaccard().similarity().alias("jaccard"),
        Cosine().similarity().alias("cosine"),
        measure.accepts().alias("is_similar"),
    )


def top_k_similar(
    family: SetFamily, k: int, measure: SimilarityMeasure = Jaccard()
) -> DataFrame:
    """Return each owner's ``k`` nearest neighbors among sets sharing at least two members with it.

    Columns: ``owner, neighbor_id, neighbor_rank, n_common, similarity``. No threshold is applied.
    """
    family.both_axes()
    duplicates = DuplicateSets(family, min_size=2)
    if duplicates.are_many:
        neighbors = _neighbors_via_representatives(duplicates, k, measure)
    else:
        neighbors = _candidate_neighbors(family, k, measure)
    top_neighbors = _best(neighbors, "owner", k, rank="neighbor_rank")
    return top_neighbors.select(
        "owner", "neighbor_id", "neighbor_rank", "n_common", "similarity"
    )


def _candidate_neighbors(
    family: SetFamily, k: int, measure: SimilarityMeasure
) -> DataFrame:
    """Return a superset of each owner's top ``k`` neighbors."""
    member_stats = family.members
    # The most frequent member is excluded from the join that counts overlaps.
    n_matches = member_stats.table.selectExpr(
        "coalesce(sum(pow(size, 2)) - pow(max(size), 2), 0) / 2"
    )
    if n_matches.first()[0] > _MATCHES_PER_CELL * member_stats.n_rows:
        return top_partners(family, k, measure)
    pairs = sum_over_shared_members(family, {"n_common": "1L"}, carry=["size"])
    scored = pairs.select(
        *PAIR_COLUMNS, "n_common", measure.similarity().alias("similarity")
    )
    return symmetrize_pairs(scored, "owner", "neighbor_id")


def _neighbors_via_representatives(
    duplicates: DuplicateSets, k: int, measure: SimilarityMeasure
) -> DataFrame:
    """Return a superset of each owner's top ``k`` neighbors by searching group representatives.

    Candidates are the lowest ids in the duplicate groups most similar to the owner's group. Each
    step keeps ``k + 1`` rows because the self-match is removed at the end.
    """
    self_pairs = duplicates.groups.selectExpr("leader", "leader", "size", "1D")
    top_groups = _best(
        _candidate_neighbors(duplicates.leaders, k, measure), "owner", k
    ).union(self_pairs)
    lowest_ids = top_per_key(
        duplicates.hand_down(duplicates.groups), ["leader"], ["owner"], k + 1
    )
    neighbors = top_groups.toDF("leader", "group", "n_common", "similarity").join(
        materialize(lowest_ids.selectExpr("leader AS group", "owner AS neighbor_id")),
        "group",
    )
    return duplicates.hand_down(_best(neighbors, "leader", k + 1)).where(
        "owner != neighbor_id"
    )


def _best(neighbors: DataFrame, key: str, k: int, rank: str | None = None) -> DataFrame:
    return top_per_key(neighbors, [key], [desc("similarity"), "neighbor_id"], k, rank)
