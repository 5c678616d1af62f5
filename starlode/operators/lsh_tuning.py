"""Evaluate the recall and cost of MinHash band layouts against the exact similarity join."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    try_divide,
)

from starlode.functions.measures import Jaccard
from starlode.operators.copies import DuplicateSets
from starlode.operators.lsh import MinHash, signatures
from starlode.operators.sets import SetFamily
from starlode.operators.similarity import prefix_candidates, verify
from starlode.operators.skew import KeyStats, skew_join, tiled_self_join
from starlode.scratch import materialize
from starlode.session import run_concurrently

_MASK_BITS = 63


def recall_by_layout(
    family: SetFamily, layouts: Sequence[MinHash], measure: Jaccard = Jaccard()
) -> DataFrame:
    """Return each layout's recall and its true, expected, found and candidate pair counts.

    Sets are deduplicated before the search, and each pair is weighted by its duplicate counts.
    Pairs of identical sets, which every layout finds, are counted without being enumerated.
    """
    duplicates = DuplicateSets(family)
    distinct_sets = duplicates.leaders
    distinct_sets.both_axes()
    largest_layout = max(layouts, key=lambda layout: layout.n_bands * layout.band_size)
    duplicate_counts = duplicates.groups.selectExpr("leader AS owner", "n_copies")
    signatures_df, similar_pairs = run_concurrently(
        family.cells.sparkSession,
        lambda: materialize(
            signatures(distinct_sets, largest_layout).join(duplicate_counts, "owner")
        ),
        lambda: materialize(
            verify(distinct_sets, prefix_candidates(distinct_sets, measure), measure)
        ),
    )
    for side in "ab":
        columns = (f"{name} AS {name}_{side}" for name in ("signature", "n_copies"))
        side_signatures = signatures_df.selectExpr(f"owner AS id_{side}", *columns)
        similar_pairs = skew_join(similar_pairs, side_signatures, f"id_{side}")

    def compute_metrics(layout: MinHash) -> DataFrame:
        shares_bucket = arrays_overlap(
            *(layout.buckets(of=f"signature_{side}") for side in "ab")
        )
        true_pairs = similar_pairs.select(
            "similarity",
            expr("n_copies_a * n_copies_b AS n_true"),
            shares_bucket.alias("is_found"),
        )
        n_duplicate_pairs = "n_copies * (n_copies - 1) div 2"
        duplicate_pairs = duplicates.groups.selectExpr(
            "1D AS similarity",
            f"if(size >= {measure.min_common}, {n_duplicate_pairs}, 0) AS n_true",
            "true AS is_found",
            f"{n_duplicate_pairs} AS n_candidates",
        )
        count_dfs = [
            duplicate_pairs,
            true_pairs,
            _candidate_counts(signatures_df, layout),
        ]
        expected_found = F.sum(layout.chance() * col("n_true"))
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
        ).agg(
            lit(layout.n_bands).alias("n_bands"),
            lit(layout.band_size).alias("band_size"),
            expr("coalesce(sum(n_true), 0) AS n_true"),
            coalesce(expected_found, lit(0.0)).alias("expected_found"),
            expr("coalesce(sum(n_candidates), 0) AS n_candidates"),
            expr("coalesce(sum(n_true) FILTER (WHERE is_found), 0) AS n_found"),
        )

    metric_dfs = run_concurrently(
        signatures_df.sparkSession,
        *(partial(compute_metrics, layout) for layout in layouts),
    )
    report = reduce(DataFrame.unionByName, metric_dfs)
    return report.withColumn("recall", try_divide("n_found", "n_true"))


def _candidate_counts(signatures_df: DataFrame, layout: MinHash) -> DataFrame:
    """Return ``n_candidates`` per pair, counting each pair only in its first colliding band.

    This lets the sum run inside the tiled join without shuffling any pairs. Each set has a bitmask
    of the earlier bands in which it shares a bucket; for most pairs the masks do not overlap.
    """
    exploded_buckets = posexplode(layout.buckets()).alias("band", "bucket")
    entries = signatures_df.select("owner", "n_copies", exploded_buckets)
    shared_buckets = KeyStats.of(entries, "bucket", min_size=2)
    by_owner = (
        shared_buckets.attach(entries)
        .groupBy("owner", "n_copies")
        .agg(expr("sort_array(collect_list(struct(band, bucket))) AS shared"))
    )
    band_bit = f"shiftleft(1L, entry.band % {_MASK_BITS})"
    colliding_entries = materialize(
        by_owner.selectExpr(
            "*", "posexplode(shared.bucket) AS (n_earlier, bucket)"
        ).selectExpr(
            "bucket",
            "owner",
            "n_copies",
            "slice(shared.bucket, 1, n_earlier) AS earlier",
            f"aggregate(slice(shared, 1, n_earlier), 0L, (bits, entry) -> bits | {band_bit}) AS bands",
        )
    )

    def first_common_band_bucket_sql(side: str) -> str:
        lower_bands_mask = "((bands_a & bands_b) - 1) & ~(bands_a & bands_b)"
        return f"get(earlier_{side}, bit_count(bands_{side} & {lower_bands_mask}))"

    is_first_collision = f"""CASE
        WHEN owner_a >= owner_b THEN false
        WHEN bands_a & bands_b = 0 THEN true
        WHEN {first_common_band_bucket_sql("a")} = {first_common_band_bucket_sql("b")} THEN false
        ELSE NOT arrays_overlap(earlier_a, earlier_b) END"""
    pairs = tiled_self_join(
        colliding_entries, "bucket", largest=shared_buckets.largest
    ).where(is_first_collision)
    return pairs.selectExpr("n_copies_a * n_copies_b AS n_candidates")
