"""Top-k set similarity join that avoids the quadratic cost of listing all overlapping pairs.

Members are ordered by ascending frequency, and a pair is found through its rarest shared member.

* A set's suffix (``tail``) is its last few members, few enough that they have fewer subsets than
  there are sets containing them. Sets that overlap only in their suffixes are never joined
  pairwise. Among the sets containing a given subset, the smallest are the best neighbors for all
  of them, so each subset keeps only those (Deng, Tao and Li, 2018).
* The other members are joined in rounds of increasing frequency. A set's k-th best score so far is
  its pruning threshold (``floor``), which rises from round to round (Xiao et al., "Top-k set
  similarity joins", 2009). A set joins on a member only if the members from that position onward
  could reach its threshold, and then only with the size classes that could reach it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, least, xxhash64

from starlode.functions.measures import SimilarityMeasure
from starlode.functions.sketches import overlap_upper_bound
from starlode.operators.pairs import symmetrize_pairs, normalized
from starlode.operators.ranking import top_per_key
from starlode.operators.sets import PROFILE_COLUMNS, SetFamily
from starlode.operators.sizing import spread
from starlode.operators.skew import KeyStats, skew_join, tiled_self_join
from starlode.scratch import materialize, materialize_with_metrics, release

_MAX_SUFFIX_LENGTH = 12

# Each round covers members whose frequencies span this many consecutive bit lengths.
_BITS_PER_ROUND = 3

# Prevents floating-point error from pushing an upper bound below a score that it equals.
_TOLERANCE = 1e-12

_NEIGHBOR_COLUMNS = ["owner", "neighbor_id", "n_common", "similarity"]


def top_partners(family: SetFamily, k: int, measure: SimilarityMeasure) -> DataFrame:
    """Return ``owner, neighbor_id, n_common, similarity`` for each owner's top ``k`` neighbors.

    Neighbors share at least two members. Ties are broken by ascending id.
    """
    in_suffix_sql = f"remaining < least(length(bin(popularity)), {_MAX_SUFFIX_LENGTH + 1}) AS in_tail"
    join_round = f"int(length(bin(popularity)) div {_BITS_PER_ROUND}) AS turn"
    cells, metrics = materialize_with_metrics(
        family.ranked_cells(*PROFILE_COLUMNS, min_size=2).selectExpr(
            "*", in_suffix_sql, join_round
        ),
        turns="coalesce(bit_or(if(in_tail, 0L, shiftleft(1L, turn))), 0)",
    )
    top_k = _top_k_by_suffix(cells.where("in_tail"), k, measure)
    for join_round in range(metrics["turns"].bit_length()):
        if metrics["turns"] >> join_round & 1:
            kth_neighbors = top_k.where(f"rank = {k}").select(
                "owner", "similarity", "neighbor_id"
            )
            thresholds = kth_neighbors.toDF("owner", "floor", "last_id")
            pairs = _find_candidate_pairs(
                family, cells.where(f"turn = {join_round}"), thresholds, measure
            )
            overlaps = family.overlaps(pairs).where("n_common > 1")
            scored = overlaps.withColumn("similarity", measure.similarity())
            exact_scores = symmetrize_pairs(scored, "owner", "neighbor_id").select(
                *_NEIGHBOR_COLUMNS
            )
            previous = top_k
            top_k = _best(top_k.select(*_NEIGHBOR_COLUMNS).union(exact_scores), k)
            release(previous, pairs)
    release(cells)
    return top_k.select(*_NEIGHBOR_COLUMNS)


def _best(neighbors: DataFrame, k: int) -> DataFrame:
    """Deduplicate pairs by highest score and materialize each owner's top ``k`` with ``rank``."""
    max_exprs = (F.max(name).alias(name) for name in ("n_common", "similarity"))
    deduplicated = neighbors.groupBy("owner", "neighbor_id").agg(*max_exprs)
    order = [desc("similarity"), "neighbor_id"]
    return materialize(top_per_key(deduplicated, ["owner"], order, k, rank="rank"))


def _top_k_by_suffix(cells: DataFrame, k: int, measure: SimilarityMeasure) -> DataFrame:
    """Rank neighbors with :func:`_best` using suffix overlap only.

    A score is underestimated only if the sets also share other members. Intermediate steps keep
    ``k + 1`` candidates because self-matches are removed at the end.
    """
    suffixes = cells.groupBy("owner", "size").agg(
        expr("sort_array(collect_list(member)) AS tail")
    )
    sets = materialize(suffixes.where("size(tail) > 1"))
    suffix_stats = KeyStats.of(sets, "tail")
    subsets = materialize(
        spread(suffix_stats.table, "tail")
        .selectExpr(
            "tail", "explode(sequence(3, shiftleft(1, size(tail)) - 1)) AS mask"
        )
        .where("bit_count(mask) > 1")
        .selectExpr(
            "tail", "filter(tail, (member, at) -> bit_get(mask, at) = 1) AS subset"
        )
    )

    def keep_smallest_sets(df: DataFrame, *keys: str) -> DataFrame:
        return top_per_key(df, keys, ["size_b", "neighbor_id"], k + 1)

    by_suffix = keep_smallest_sets(sets.toDF("neighbor_id", "size_b", "tail"), "tail")
    by_subset = materialize(
        keep_smallest_sets(subsets.join(by_suffix, "tail").drop("tail"), "subset")
    )
    suffix_overlaps = (
        skew_join(subsets, by_subset, "subset")
        .groupBy("tail", "neighbor_id", "size_b")
        .agg(expr("bigint(max(size(subset))) AS n_common"))
    )
    candidates = keep_smallest_sets(suffix_overlaps, "tail", "n_common")
    neighbors = suffix_stats.join(sets.withColumnRenamed("size", "size_a"), candidates)
    scored = neighbors.where("owner != neighbor_id").withColumn(
        "similarity", measure.similarity()
    )
    top_k = _best(scored, k)
    release(sets, suffix_stats.table, subsets, by_subset)
    return top_k


def _find_candidate_pairs(
    family: SetFamily,
    cells: DataFrame,
    thresholds: DataFrame,
    measure: SimilarityMeasure,
) -> DataFrame:
    """Materialize pairs that share a member in ``cells`` and could reach either set's threshold."""
    cells = cells.where("remaining > 1").select(
        "owner", "member", "remaining", "in_tail", *PROFILE_COLUMNS
    )
    # A size class is a bit length. Within it, the size nearest to `remaining` can score highest.
    size_classes = (
        f"explode(sequence(2, {family.owners.largest.bit_length()})) AS size_class"
    )
    best_size = (
        "least(greatest(remaining, 1L << (size_class - 1)), (1L << size_class) - 1)"
    )
    upper_bound = measure.similarity(
        f"least(remaining, {best_size})", "size", best_size
    )
    probe_rows = (
        family.owners.join(cells, thresholds, "left")
        .fillna({"floor": 0.0})
        .selectExpr("*", size_classes, "true AS seeks")
        .where(upper_bound + _TOLERANCE >= col("floor"))
    )
    index_rows = cells.selectExpr(
        "*", "length(bin(size)) AS size_class", "false AS seeks"
    )
    join_input = materialize(
        probe_rows.unionByName(index_rows, allowMissingColumns=True)
        .withColumn("key", xxhash64("member", "size_class"))
        .drop("member", "size_class")
    )
    matches = tiled_self_join(
        join_input,
        "key",
        left="seeks",
        right="NOT seeks",
        either="NOT in_tail",
        largest=family.members.largest,
    )
    with_bounds = matches.withColumn(
        "n_common", least("remaining_a", "remaining_b", overlap_upper_bound())
    ).withColumn("bound", measure.similarity())
    is_candidate = (
        "n_common > 1 AND (bound > floor_a OR bound = floor_a AND owner_b <= last_id_a)"
    )
    pairs = materialize(
        normalized(with_bounds.where(is_candidate), "owner_a", "owner_b").distinct()
    )
    release(join_input)
    return pairs
