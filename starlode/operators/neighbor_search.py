"""Candidate neighbour generation for rating prediction.

A target is an ``owner, member`` cell to predict. Its candidates are the member's *holders*, the
other owners whose sets contain it: the item's raters (user-based) or the user's items (item-based).

Enumerating holders is usually cheap, but is quadratic for very popular items or very active users.
Each target therefore uses the cheapest of several exact strategies: direct search over the member's
holders, indirect search over the owner's possible neighbours (its *reach*), or cluster search via
:mod:`starlode.operators.crowds` when several popular members make both expensive. Expensive
targets try :mod:`starlode.operators.early_stopping` first.

Both public functions return ``owner, member, neighbor, value``, where ``value`` is the neighbour's.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starlode.functions.correlation import neighbour_rank_key
from starlode.functions.ratings import MeanMode
from starlode.functions.sketches import fingerprint
from starlode.operators.cooccurrence import correlate_pairs
from starlode.operators.crowds import OwnerClusters, popularity_threshold
from starlode.operators.early_stopping import meet_in_order, page_size
from starlode.operators.pairs import PAIR_COLUMNS, symmetrize_pairs, normalized
from starlode.operators.ranking import top_per_key
from starlode.operators.sets import SetFamily
from starlode.operators.sizing import prefilter_by_keys, spread
from starlode.operators.skew import KeyStats, skew_join
from starlode.scratch import materialize, materialize_with_metrics

_TARGET_COLUMNS = ["owner", "member"]
_CANDIDATE_COLUMNS = [*_TARGET_COLUMNS, "neighbor", "value"]
_SEARCH_COST = "least(n_holders, reach)"
_USES_INDIRECT_SEARCH = "n_holders > reach"
_IS_SKIPPED_CELL = "value = spared.value AND coalesce(member = spared.member, true)"

# Limit a target's ordered scan of holders to half the cost of its cheapest alternative.
_SCAN_LIMIT = "if(n_holders <= 2 * reach, n_holders, ceil(reach / 2))"

# Each optimization needs extra passes over the cells, so it only pays off once the searches it
# could speed up cost this many times as much as one pass.
_STEPS_PER_CELL = 8

# A cluster's shortlist has this many owners for each neighbour that a target could need.
_SHORTLIST_SLACK = 4


def correlatable_candidates(
    family: SetFamily, targets: DataFrame, k: int, means: MeanMode = MeanMode.TRUNCATED
) -> DataFrame:
    """Return a superset of each target's top ``k`` neighbours by correlation."""
    owner_stats, member_stats = family.both_axes()
    threshold = popularity_threshold(family)
    clusters = OwnerClusters(family)
    cost_filters = {
        "all": "true",
        "long": f"{_SEARCH_COST} > {2 * page_size(k)}",
        "crowded": f"{_SEARCH_COST} > 2 * reach_past_crowds + {threshold}",
    }
    cost_aggs = {
        name: f"coalesce(sum(if({condition}, {_SEARCH_COST}, 0)), 0)"
        for name, condition in cost_filters.items()
    }
    indirect_costs = _estimate_indirect_costs(family, targets, means)
    pending, n_steps = materialize_with_metrics(
        member_stats.attach(
            owner_stats.join(targets, indirect_costs), "size AS n_holders"
        ),
        **cost_aggs,
    )
    step_budget = _STEPS_PER_CELL * owner_stats.n_rows
    candidate_dfs = []

    if n_steps["long"] > step_budget:
        expensive_targets = pending.where(cost_filters["long"])
        if n_steps["crowded"] > step_budget:
            expensive_targets = clusters.leaders.members.attach(
                expensive_targets, "size AS n_crowds", how="left"
            )
            cluster_cost = (
                f"if({cost_filters['crowded']}, reach_past_crowds + n_crowds, NULL)"
            )
            expensive_targets = expensive_targets.withColumn(
                "reach", expr(f"least(reach, {cluster_cost})")
            )
        expensive_targets = expensive_targets.selectExpr(
            *_TARGET_COLUMNS, "n_holders", f"{_SCAN_LIMIT} AS patience"
        )
        candidates, resolved = meet_in_order(family, expensive_targets, k, means)
        pending, n_steps = materialize_with_metrics(
            pending.join(resolved, _TARGET_COLUMNS, "left_anti"), **cost_aggs
        )
        candidate_dfs.append(candidates)

    if n_steps["crowded"] > step_budget:
        cluster_targets = pending.where(cost_filters["crowded"])
        candidates, resolved = _cluster_candidates(
            family, clusters, cluster_targets, k, means
        )
        pending, n_steps = materialize_with_metrics(
            pending.join(resolved, _TARGET_COLUMNS, "left_anti"), **cost_aggs
        )
        candidate_dfs.append(candidates)

    eligible_cells = (
        _limit_duplicate_owners(family, k + 1)
        if n_steps["all"] > step_budget
        else family.cells
    )
    holders = eligible_cells.withColumnRenamed("owner", "neighbor")
    candidate_dfs.append(
        _direct_candidates(
            pending.where(f"NOT {_USES_INDIRECT_SEARCH}"), holders, member_stats
        )
    )
    candidate_dfs.append(
        _indirect_candidates(
            family,
            family.cells,
            pending.where(_USES_INDIRECT_SEARCH),
            holders,
            _IS_SKIPPED_CELL,
        )
    )
    return reduce(DataFrame.unionByName, candidate_dfs)


def listed_candidates(
    family: SetFamily, targets: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return the candidates paired with the target's owner in ``pairs``, in either order."""
    edges = materialize(
        symmetrize_pairs(normalized(pairs).distinct(), "owner", "neighbor")
    )
    edge_stats = KeyStats.of(edges, "owner")
    member_stats = family.members
    with_reach = edge_stats.attach(targets, "size AS reach")
    target_costs = materialize(member_stats.attach(with_reach, "size AS n_holders"))
    holders = family.cells.withColumnRenamed("owner", "neighbor")

    indirect = edge_stats.join(
        edges,
        spread(
            target_costs.where(_USES_INDIRECT_SEARCH).select(*_TARGET_COLUMNS),
            *_TARGET_COLUMNS,
        ),
    )
    direct = _direct_candidates(
        target_costs.where(f"NOT {_USES_INDIRECT_SEARCH}"), holders, member_stats
    )
    listed_direct = direct.join(edges, ["owner", "neighbor"], "left_semi")
    return listed_direct.unionByName(
        _filter_member_holders(indirect, holders, target_costs)
    )


def _estimate_indirect_costs(
    family: SetFamily, targets: DataFrame, means: MeanMode
) -> DataFrame:
    """Return ``owner, reach, reach_past_crowds, spared``: indirect search costs and cells to skip.

    A correlation needs two shared members that the owner rated differently, so the search can skip
    all members with one value, and picks the value with the most holders. The exception is a
    fractional value: it differs from its truncated mean and needs no second value, so only one
    member is skipped.
    """
    cells = family.members.attach(
        prefilter_by_keys(family.cells, targets.select("owner")), "size"
    )
    by_value = cells.groupBy("owner", "value").agg(
        expr("sum(size) AS n_holders"),
        expr(
            f"sum(if(size > {popularity_threshold(family)}, 0, size)) AS n_past_crowds"
        ),
        expr("max(size) AS top_size"),
        expr("max_by(member, size) AS top"),
    )
    equals_own_mean = "true" if means is MeanMode.EXACT else "value = rint(value)"
    n_skipped = f"if({equals_own_mean}, n_holders, top_size)"
    skip_key = (
        f"named_struct('value', value, 'member', if({equals_own_mean}, NULL, top))"
    )
    return by_value.groupBy("owner").agg(
        expr(f"sum(n_holders) - max({n_skipped}) AS reach"),
        expr("sum(n_past_crowds) AS reach_past_crowds"),
        expr(f"max_by({skip_key}, {n_skipped}) AS spared"),
    )


def _limit_duplicate_owners(family: SetFamily, max_owners: int) -> DataFrame:
    """Keep the cells of the first ``max_owners`` identical owners; later ones lose all ties."""
    profile = expr(fingerprint("member, value")).alias("profile")
    profiles = family.cells.groupBy("owner").agg(profile)
    first_owners = top_per_key(profiles, ["profile"], ["owner"], max_owners).select(
        "owner"
    )
    return materialize(family.owners.join(family.cells, first_owners, "left_semi"))


def _direct_candidates(
    target_costs: DataFrame, holders: DataFrame, members: KeyStats
) -> DataFrame:
    targets = spread(target_costs.select(*_TARGET_COLUMNS), *_TARGET_COLUMNS)
    return (
        members.join(holders, targets)
        .where("owner != neighbor")
        .select(*_CANDIDATE_COLUMNS)
    )


def _indirect_candidates(
    family: SetFamily,
    owner_cells: DataFrame,
    target_costs: DataFrame,
    holders: DataFrame,
    skip_condition: str = "false",
) -> DataFrame:
    """Find holders sharing a member in ``owner_cells``, ignoring ``skip_condition`` matches."""
    indirect_targets = target_costs.selectExpr("owner", "member AS wanted", "spared")
    probe_cells = (
        family.owners.join(owner_cells, indirect_targets)
        .where(f"NOT ({skip_condition})")
        .drop("spared", "value")
    )
    matches = family.members.join(
        holders.drop("value"), spread(probe_cells, "owner", "wanted")
    )
    candidates = matches.selectExpr("owner", "wanted AS member", "neighbor")
    return _filter_member_holders(candidates, holders, target_costs).distinct()


def _cluster_candidates(
    family: SetFamily,
    clusters: OwnerClusters,
    target_costs: DataFrame,
    k: int,
    means: MeanMode,
) -> tuple[DataFrame, DataFrame]:
    """Return candidates for targets with a popular member, and the targets they fully resolve.

    *Close* neighbours share an unpopular member and are all enumerated. *Distant* ones have their
    cluster's weight, so the best are on the shortlist unless close neighbours displace them.
    """
    shortlist_length = _SHORTLIST_SLACK * (k + 1)
    holders = family.cells.withColumnRenamed("owner", "neighbor")
    with_cluster = family.owners.join(target_costs, clusters.membership)
    targets = materialize(
        clusters.leaders.members.attach(with_cluster, "size AS n_crowds").where(
            "reach_past_crowds + n_crowds < least(n_holders, reach)"
        )
    )
    close_candidates = _indirect_candidates(
        family, clusters.other_cells, targets, holders
    )
    shortlists = _build_shortlists(
        clusters, targets.select("leader", "member").distinct(), shortlist_length, means
    )
    shortlisted = clusters.sizes.join(
        targets.select("leader", *_TARGET_COLUMNS), shortlists, also_on=["member"]
    )
    candidates = materialize(
        close_candidates.unionByName(
            shortlisted.select(*_CANDIDATE_COLUMNS, "place"), allowMissingColumns=True
        )
        .groupBy(*_CANDIDATE_COLUMNS)
        .agg(expr("any(place IS NULL) AS is_close"), expr("min(place) AS place"))
    )
    unresolved = (
        candidates.groupBy(*_TARGET_COLUMNS)
        .agg(
            expr("count(place) AS n_listed"),
            expr("count_if(NOT is_close AND owner != neighbor) AS n_distant"),
        )
        .where(f"n_listed = {shortlist_length} AND n_distant < {k}")
    )
    resolved = materialize(
        targets.select(*_TARGET_COLUMNS).join(unresolved, _TARGET_COLUMNS, "left_anti")
    )
    valid_candidates = candidates.where("owner != neighbor").join(
        resolved, _TARGET_COLUMNS, "left_semi"
    )
    top_distant = top_per_key(
        valid_candidates.where("NOT is_close"), _TARGET_COLUMNS, ["place"], k
    )
    return (
        valid_candidates.where("is_close")
        .union(top_distant)
        .select(*_CANDIDATE_COLUMNS),
        resolved,
    )


def _build_shortlists(
    clusters: OwnerClusters, cluster_targets: DataFrame, length: int, means: MeanMode
) -> DataFrame:
    """Return the top holders by cluster weight per ``leader, member``, as ``neighbor, value``."""
    leaders = clusters.leaders
    cluster_cells = leaders.cells.withColumnRenamed("owner", "crowd")
    cluster_pairs = materialize(
        leaders.members.join(
            cluster_cells, spread(cluster_targets, "leader", "member")
        ).selectExpr(
            "*", "least(leader, crowd) AS id_a", "greatest(leader, crowd) AS id_b"
        )
    )
    scored = cluster_pairs.join(
        correlate_pairs(leaders, cluster_pairs.select(*PAIR_COLUMNS).distinct(), means),
        PAIR_COLUMNS,
    )
    top_clusters = top_per_key(
        scored, ["leader", "member"], [neighbour_rank_key().desc(), "crowd"], length
    )
    first_owners = top_per_key(clusters.membership, ["leader"], ["owner"], length)
    candidates = skew_join(
        materialize(top_clusters),
        first_owners.selectExpr("leader AS crowd", "owner AS neighbor"),
        "crowd",
    )
    order = [neighbour_rank_key().desc(), "neighbor"]
    shortlists = top_per_key(
        candidates, ["leader", "member"], order, length, rank="place"
    )
    return materialize(
        shortlists.select("leader", "member", "neighbor", "value", "place")
    )


def _filter_member_holders(
    candidates: DataFrame, holders: DataFrame, targets: DataFrame
) -> DataFrame:
    matches = candidates.join(
        prefilter_by_keys(holders, targets.select("member")), ["neighbor", "member"]
    )
    return matches.where("owner != neighbor").select(*_CANDIDATE_COLUMNS)
