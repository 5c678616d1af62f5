"""Approximate similarity joins using locality-sensitive hashing (LSH).

Both schemes compute a signature per set, hash it into a few buckets, and compare only sets that
share a bucket. Candidates are then scored exactly, so false negatives are possible but false
positives are not.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256
from itertools import count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from starlode.functions import sketches
from starlode.functions.measures import Cosine, Jaccard, SimilarityMeasure
from starlode.operators.pairs import PAIR_COLUMNS
from starlode.operators.sets import PROFILE_COLUMNS, SetFamily
from starlode.operators.similarity import could_be_similar, search
from starlode.operators.sizing import estimate_task_count
from starlode.operators.skew import KeyStats, tiled_self_join


@dataclass(frozen=True)
class MinHash:
    """LSH for Jaccard similarity: sets collide if they match on all values of any one band.

    The defaults give 27% recall at similarity 0.5 and 92% at 0.7. Using 40 bands of size 3 gives
    99.5% at 0.5, at the cost of more candidates.
    """

    n_bands: int = 20
    band_size: int = 6

    def __post_init__(self) -> None:
        if min(self.n_bands, self.band_size) < 1:
            raise ValueError("n_bands and band_size must be at least 1")

    def signature(self) -> str:
        return sketches.minhash_signature("member", self.n_bands * self.band_size)

    def buckets(self, n_sets: int = 0, of: str = "signature") -> Column:
        """Return an array with one bucket per band of the signature column ``of``."""
        band_hashes = (
            f"xxhash64({band}, slice({of}, {band * self.band_size + 1}, {self.band_size}))"
            for band in range(self.n_bands)
        )
        return expr(f"array({', '.join(band_hashes)})")

    def chance(self, similarity: str = "similarity") -> Column:
        """Return the probability that a pair with this Jaccard similarity shares a bucket."""
        return expr(f"1 - pow(1 - pow({similarity}, {self.band_size}), {self.n_bands})")


@dataclass(frozen=True)
class Hyperplanes:
    """LSH for cosine similarity: sets collide if they share a prefix in one of several bit orders.

    Sorting by permuted bits makes signatures with a common prefix adjacent. Bucketing by that
    prefix finds the same neighbours without a sort, and does not truncate them in dense regions.
    The prefix grows with the number of sets, keeping the mean bucket size at most ``n_neighbors``.
    """

    n_bits: int = 100
    n_orders: int = 10
    n_neighbors: int = 200

    def __post_init__(self) -> None:
        if min(self.n_bits, self.n_orders, self.n_neighbors) < 1:
            raise ValueError("n_bits, n_orders and n_neighbors must be at least 1")

    def signature(self) -> str:
        return sketches.hyperplane_signature("member", self.n_bits)

    def buckets(self, n_sets: int) -> Column:
        """Return an array with one bucket per bit permutation of the ``signature`` column."""
        bucket_keys = (
            ", ".join(
                [str(index), *(f"substr(signature, {bit + 1}, 1)" for bit in prefix)]
            )
            for index, prefix in enumerate(self.prefixes(n_sets))
        )
        return expr(f"array({', '.join(f'xxhash64({key})' for key in bucket_keys)})")

    def prefixes(self, n_sets: int) -> list[list[int]]:
        """Return each permutation's leading bit positions, which overlap only once bits run out."""
        prefix_length = min(
            self.n_bits, math.ceil(math.log2(max(1, n_sets / self.n_neighbors)))
        )
        if prefix_length == 0:
            return [[]]
        chunks = (
            permutation[start : start + prefix_length]
            for permutation in map(self._shuffled_bits, count())
            for start in range(0, self.n_bits - prefix_length + 1, prefix_length)
        )
        return list(islice(chunks, self.n_orders))

    def _shuffled_bits(self, seed: int) -> list[int]:
        return sorted(
            range(self.n_bits), key=lambda bit: sha256(b"%d:%d" % (seed, bit)).digest()
        )


LshScheme = MinHash | Hyperplanes


class SignatureFamily(SetFamily):
    """A set family that computes a ``signature`` in the same aggregation as its owner stats."""

    def __init__(self, family: SetFamily, scheme: LshScheme):
        super().__init__(family.cells.select("owner", "member"))
        self._scheme = scheme

    @cached_property
    def owners(self) -> KeyStats:
        """Per-owner statistics and signatures, aggregated after shuffling the narrow cell rows.

        A partial signature per owner and input partition would be many times larger than the
        cells it summarises. Range partitioning keeps a typical owner in one partition and splits
        a hot key across several.
        """
        partitioned = self.cells.repartitionByRange(
            estimate_task_count(self.cells), "owner", "member"
        )
        signature = self._scheme.signature()
        return KeyStats.of(
            partitioned, "owner", signature=signature, **self._owner_summaries()
        )


def jaccard_join(
    family: SetFamily, measure: Jaccard = Jaccard(), scheme: MinHash = MinHash()
) -> DataFrame:
    """Find similar pairs using MinHash; return ``id_a, id_b, n_common, similarity``."""
    return _lsh_join(family, measure, scheme)


def cosine_join(
    family: SetFamily, measure: Cosine = Cosine(), scheme: Hyperplanes = Hyperplanes()
) -> DataFrame:
    """Find similar pairs using random hyperplanes; return ``id_a, id_b, n_common, similarity``."""
    return _lsh_join(family, measure, scheme)


def _lsh_join(
    family: SetFamily, measure: SimilarityMeasure, scheme: LshScheme
) -> DataFrame:
    def generate_candidates(sets: SetFamily) -> DataFrame:
        n_sets = sets.owners.n_keys
        return colliding_pairs(
            sets.own_statistics, scheme.buckets(n_sets), measure, n_sets=n_sets
        )

    return search(SignatureFamily(family, scheme), measure, generate_candidates)


def signatures(family: SetFamily, scheme: LshScheme) -> DataFrame:
    """Return a materialized table of ``owner, signature`` with each set's size and bitmap."""
    return SignatureFamily(family, scheme).owners.table.select(
        "owner", "signature", *PROFILE_COLUMNS
    )


def merge_minhashes(existing: DataFrame, additions: DataFrame) -> DataFrame:
    """Merge new members' MinHash :func:`signatures` with existing ones; return the changed sets."""
    previous = existing.join(additions, "owner", "left_semi")
    joined = additions.alias("new").join(previous.alias("old"), "owner", "left")
    elementwise_min = "zip_with(new.signature, old.signature, (x, y) -> least(x, y))"
    return joined.selectExpr(
        "owner",
        f"coalesce({elementwise_min}, new.signature) AS signature",
        "new.size + coalesce(old.size, 0) AS size",
        *(
            f"new.{column} | coalesce(old.{column}, 0) AS {column}"
            for column in sketches.BITMAP_COLUMNS
        ),
    )


def candidate_pairs(
    family: SetFamily, scheme: LshScheme, measure: SimilarityMeasure | None = None
) -> DataFrame:
    """Return the :func:`colliding_pairs` of an entire set family."""
    owner_stats = SignatureFamily(family, scheme).owners
    buckets = scheme.buckets(owner_stats.n_keys)
    return colliding_pairs(
        owner_stats.table, buckets, measure, n_sets=owner_stats.n_keys
    )


def colliding_pairs(
    signatures_df: DataFrame,
    buckets: Column,
    measure: SimilarityMeasure | None = None,
    *,
    either: str | None = None,
    n_sets: int | None = None,
) -> DataFrame:
    """Return ``id_a, id_b, n_buckets`` for pairs of materialized signatures that share a bucket.

    If ``measure`` is given, pairs that cannot be similar are pruned inside the join. If ``either``
    names a boolean column, it must be true for at least one side of the pair.
    """
    payload_columns = [
        "owner",
        *(PROFILE_COLUMNS if measure else ()),
        *([either] if either else ()),
    ]
    bucketed = signatures_df.select(explode(buckets).alias("bucket"), *payload_columns)
    matches = tiled_self_join(bucketed, "bucket", either=either, largest=n_sets)
    if measure:
        matches = matches.where(could_be_similar(measure))
    pairs = matches.where("owner_a < owner_b").selectExpr(
        "owner_a AS id_a", "owner_b AS id_b"
    )
    return pairs.groupBy(*PAIR_COLUMNS).agg(F.count("*").cast("int").alias("n_buckets"))
