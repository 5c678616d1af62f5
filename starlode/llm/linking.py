"""Clusters similar sets from their MinHash bands, using only DataFrame functions.

Two nodes are linked if they share a bucket and their exact Jaccard similarity meets the threshold.
The clusters are the connected components, which can be found without comparing every pair:

1. Each bucket picks its best-connected node as *pivot*. The buckets of one pivot form its *star*.
2. Every member of a star is compared with the pivot, and the matches are merged into components.
3. The remaining candidates are pairs that share a bucket and include an *outlier* (``is_stray``),
   a member outside the star's largest component. They are compared in tiles of bounded size, and
   their matches are merged as well.

A cluster of near-duplicates of any size is thus resolved in linear time. So are templated texts
that fall just below the threshold: in a star of mostly outliers, prefix filtering joins them only
on their rarest differences from the pivot, unless comparing against every member is cheaper.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    row_number,
    size,
    xxhash64,
)

from starlode.llm.sieve import apply_bloom_filter
from starlode.operators.graph import connected_components
from starlode.operators.pairs import normalized
from starlode.operators.sizing import spread
from starlode.operators.skew import KeyStats, skew_join
from starlode.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)
from starlode.session import run_concurrently

# Each side of a tile holds about this many shingles, or a few hundred members of a star.
_TILE_WEIGHT = 1 << 18
_MEMBER_WEIGHT = 768

# Prefix filtering avoids comparing all pairs of outliers. It pays off when outliers are the
# majority of their star and there are more than this many.
_FEW_OUTLIERS_THRESHOLD = 64

_MEMBER_COLUMNS = ["pivot", "node"]
_PAYLOAD_COLUMNS = ["component", "bands", "n", "n_delta", "delta"]


def find_similarity_components(
    node_buckets: DataFrame,
    fetch_contents: Callable[[DataFrame], DataFrame],
    percent: int,
    to_array: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``node, component`` for every linked node. A component's id is one of its nodes.

    ``node_buckets`` is a materialized table with a unique ``node`` and its ``buckets``, one per
    band, for at most 63 bands. ``fetch_contents`` adds a ``content`` column to a table of nodes:
    either an array of distinct values, or a value that ``to_array`` converts to an array that may
    contain duplicates. A link requires ``100 * intersection >= percent * union``.
    """
    star_edges, n_star_edges = _build_star_edges(node_buckets)
    if not n_star_edges:
        return star_edges.selectExpr("node", "node AS component")
    nodes = star_edges.selectExpr("explode(array(pivot, node)) AS node").distinct()
    star_stats, contents = run_concurrently(
        node_buckets.sparkSession,
        lambda: KeyStats.of(star_edges, "pivot"),
        lambda: materialize(fetch_contents(nodes).select("node", "content")),
    )
    pivot_contents = star_stats.table.join(contents.toDF("pivot", "centre"), "pivot")
    node_values = col("content")
    pivot_values = col("centre")
    if to_array:
        # The pivot's set size is derived from the differences, so it needs no deduplication.
        node_values = array_distinct(to_array(node_values))
        pivot_values = to_array(pivot_values)
    diff_exprs = (
        "array_except(ours, theirs) AS gained",
        "array_except(theirs, ours) AS lost",
    )
    pivot_diffs = materialize(
        star_stats.join(star_edges.join(contents, "node"), pivot_contents)
        .withColumns({"ours": node_values, "theirs": pivot_values})
        .selectExpr(*star_edges.columns, "size", "size(ours) AS n", *diff_exprs)
        .selectExpr(
            *star_edges.columns,
            "n",
            "n - size(gained) + size(lost) AS n_theirs",
            "if(size > 1, concat(gained, lost), NULL) AS delta",
            "size(gained) + size(lost) AS n_delta",
        )
    )
    release(contents, star_edges)

    links = pivot_diffs.where(_is_similar("n_delta", "n + n_theirs", percent))
    components = connected_components(links.selectExpr("pivot AS id_a", "node AS id_b"))
    cross_edges, n_cross_edges = materialize_with_count(
        _find_cross_component_edges(pivot_diffs, star_stats, components, percent)
    )
    release(pivot_diffs)
    if not n_cross_edges:
        return components
    merged = connected_components(cross_edges)
    component_mapping = merged.selectExpr("node AS component", "component AS merged")
    remapped = skew_join(components, component_mapping, "component", "left")
    return materialize(
        remapped.selectExpr(
            "node", "coalesce(merged, component) AS component"
        ).unionByName(merged.join(components, "node", "left_anti"))
    )


def _is_similar(diff_size: str, total_size: str, percent: int) -> str:
    """Build the SQL Jaccard predicate from the symmetric difference size and summed set sizes."""
    return f"{100 + percent}L * ({diff_size}) <= {100 - percent}L * ({total_size})"


def _build_star_edges(node_buckets: DataFrame) -> tuple[DataFrame, int]:
    """Return ``pivot, node, bands`` and the row count. ``bands`` is a bitmask of shared buckets."""
    entries = node_buckets.selectExpr("node", "posexplode(buckets) AS (band, bucket)")
    shared_buckets = KeyStats.of(entries, "bucket", min_size=2)
    members = materialize(
        shared_buckets.attach(
            apply_bloom_filter(entries, shared_buckets.table, "bucket"), "size"
        ).withColumn("reach", F.sum("size").over(Window.partitionBy("node")))
    )
    pivots = members.groupBy("bucket").agg(
        expr("max_by(node, struct(reach, node)) AS pivot")
    )
    edges_with_count = materialize_with_count(
        shared_buckets.join(members, pivots)
        .where("node != pivot")
        .groupBy("pivot", "node")
        .agg(expr("bit_or(shiftleft(1L, band)) AS bands"))
    )
    release(members, shared_buckets.table)
    return edges_with_count


def _find_cross_component_edges(
    pivot_diffs: DataFrame, star_stats: KeyStats, components: DataFrame, percent: int
) -> DataFrame:
    """Return ``id_a, id_b`` for components connected by a link between two members of a star.

    The symmetric difference of two sets equals that of their differences from the pivot, so the
    short ``delta`` arrays can replace the sets, and their sizes give a lower bound on the distance.
    """
    labeled = materialize(
        pivot_diffs.select("pivot", "node", "n_delta")
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    unresolved_stars, metrics = materialize_with_metrics(
        labeled.groupBy("pivot", "component")
        .count()
        .groupBy("pivot")
        .agg(
            expr("max(struct(count, component)) FILTER (WHERE count > 1) AS home"),
            expr("sum(count) AS n_members"),
            expr("count(*) > 1 AS is_open"),
        )
        .where("is_open")
        .withColumn("n_strays", expr("n_members - coalesce(home.count, 0)"))
        .withColumn(
            "is_crowded",
            expr(f"n_strays > greatest(home.count, {_FEW_OUTLIERS_THRESHOLD})"),
        ),
        n_crowded="count_if(is_crowded)",
    )
    members = star_stats.join(labeled, unresolved_stars).selectExpr(
        *labeled.columns,
        "n_strays",
        "is_crowded",
        "NOT component <=> home.component AS is_stray",
    )
    sets = pivot_diffs.drop("n_delta")
    if not metrics["n_crowded"]:
        return _links(
            _build_blocked_pairs(
                members.selectExpr("*", "true AS meets_all"), sets, star_stats
            ),
            percent,
        )

    outliers = members.where("is_crowded AND is_stray").join(sets, _MEMBER_COLUMNS)
    pairs, prefix_filtered = _prefix_pairs(outliers, percent)
    flagged = members.join(
        prefix_filtered.selectExpr(*_MEMBER_COLUMNS, "false AS meets_all"),
        _MEMBER_COLUMNS,
        "left",
    )
    blocked_pairs = _build_blocked_pairs(
        materialize(flagged.fillna({"meets_all": True})), sets, star_stats
    )
    for side in "ab":
        aliases = (f"{name} AS {name}_{side}" for name in ("node", *_PAYLOAD_COLUMNS))
        pairs = pairs.join(
            outliers.selectExpr("pivot", *aliases), ["pivot", f"node_{side}"]
        )
    return _links(blocked_pairs.unionByName(pairs, allowMissingColumns=True), percent)


def _prefix_pairs(strays: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs ``pivot, node_a, node_b`` and the outliers covered by prefix filtering.

    The candidates include every link among the covered outliers.

    Each delta is sorted by ascending frequency within its star. Two sets differ at least in the
    elements before the first one that their deltas share. If they are linked, that element must
    therefore be in the *probe prefix* of one (its share of the allowed distance) and in the longer
    index prefix of the other. An outlier is not covered if its probe prefix extends past its delta,
    or if the frequencies of its probe elements add up to at least the star's number of outliers.

    Elements unique to one outlier sort first and produce no candidates, so they are counted and
    removed from the delta before sorting. If they fill the whole prefix, the sort is skipped.
    """
    in_probe_prefix = _is_similar("place", "n", percent)
    in_index_prefix = f"{percent}L * place <= {100 - percent}L * n"
    element_stats = KeyStats.of(
        _elements(strays),
        "element",
        pivot="min(pivot)",
        node="min(node)",
        value="min(value)",
    )
    singletons = element_stats.table.where("size = 1").groupBy(*_MEMBER_COLUMNS)
    matchable = (
        strays.join(
            singletons.agg(collect_list("value").alias("own")), _MEMBER_COLUMNS, "left"
        )
        .withColumn("own", coalesce("own", array()))
        .withColumn("place", size("own"))
        .where(in_index_prefix)
        .selectExpr(
            *_MEMBER_COLUMNS,
            "component",
            "n",
            "place",
            "array_except(delta, own) AS delta",
        )
    )
    elements = _elements(matchable).drop("value")
    frequency_window = Window.partitionBy(*_MEMBER_COLUMNS).orderBy("size", "element")
    index_prefixes = materialize(
        element_stats.join(
            elements, element_stats.table.where("size > 1").select("element", "size")
        )
        .withColumn("place", col("place") + row_number().over(frequency_window) - 1)
        .where(in_index_prefix)
    )
    probe_prefixes = index_prefixes.where(in_probe_prefix)
    prefix_filtered = materialize(
        strays.where(f"NOT {_is_similar('n_delta', 'n', percent)}")
        .join(
            probe_prefixes.groupBy(*_MEMBER_COLUMNS).agg(F.sum("size").alias("cost")),
            _MEMBER_COLUMNS,
            "left",
        )
        .where("coalesce(cost, 0) < n_strays")
        .select(*_MEMBER_COLUMNS)
    )
    probes = probe_prefixes.join(prefix_filtered, _MEMBER_COLUMNS, "left_semi")
    candidates = element_stats.join(
        index_prefixes,
        probes.selectExpr("element", "node AS node_b", "component AS component_b"),
    )
    pair_exprs = "least(node, node_b) AS node_a", "greatest(node, node_b) AS node_b"
    return (
        candidates.where("component != component_b")
        .selectExpr("pivot", *pair_exprs)
        .distinct(),
        prefix_filtered,
    )


def _elements(strays: DataFrame) -> DataFrame:
    """Explode each delta into one row per ``value``, with an ``element`` key scoped to its star."""
    exploded = strays.withColumn("value", explode("delta")).drop("delta")
    return exploded.withColumn("element", xxhash64("pivot", "value"))


def _build_blocked_pairs(
    members: DataFrame, sets: DataFrame, star_stats: KeyStats
) -> DataFrame:
    """Return each star's pairs that include an outlier and a ``meets_all`` member, with payloads.

    One pool pairs the ``meets_all`` outliers with every member. The other pairs the remaining
    outliers with the ``meets_all`` members.
    """
    pooled = members.selectExpr("*", "explode(array(true, false)) AS pool").selectExpr(
        "*", "is_stray AND meets_all = pool AS in_a", "pool OR meets_all AS in_b"
    )
    weight = f"(n_delta + {_MEMBER_WEIGHT}) / {_TILE_WEIGHT}"
    slice_counts = (
        expr(f"ceil(sum({weight}) FILTER (WHERE in_{x})) AS n_slices_{x}") for x in "ab"
    )
    grid_sizes = materialize(
        pooled.groupBy("pivot", "pool").agg(*slice_counts).dropna()
    )
    rows = star_stats.join(pooled, grid_sizes, also_on=["pool"]).join(
        sets, _MEMBER_COLUMNS
    )
    tile_keys = ["pivot", "pool", "slice_a", "slice_b"]

    def replicate_to_tiles(side: str, other_side: str) -> DataFrame:
        tiled = rows.where(f"in_{side}").selectExpr(
            *tile_keys[:2],
            f"pmod(xxhash64(node), n_slices_{side}) AS slice_{side}",
            f"explode(sequence(0L, n_slices_{other_side} - 1)) AS slice_{other_side}",
            *(f"{name} AS {name}_{side}" for name in ("is_stray", *_PAYLOAD_COLUMNS)),
        )
        return spread(tiled, *tile_keys)

    pairs = replicate_to_tiles("a", "b").join(
        replicate_to_tiles("b", "a").hint("merge"), tile_keys
    )
    return pairs.where("NOT is_stray_b OR component_a < component_b")


def _links(pairs: DataFrame, percent: int) -> DataFrame:
    """Return the distinct component pairs for candidates that share a bucket and are similar."""
    diff_size = "n_delta_a + n_delta_b - 2 * size(array_intersect(delta_a, delta_b))"
    is_link = f"""CASE
        WHEN bands_a & bands_b != 0
            AND {_is_similar("abs(n_delta_a - n_delta_b)", "n_a + n_b", percent)}
            AND {_is_similar("abs(n_a - n_b)", "n_a + n_b", percent)}
        THEN {_is_similar(diff_size, "n_a + n_b", percent)} END"""
    return normalized(pairs.where(is_link), "component_a", "component_b").distinct()
