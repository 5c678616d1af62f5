"""Fixed-size set sketches, computed as aggregates over a set's members.

All sketches use ``xxhash64`` and order-independent integer aggregates, so they are deterministic
and support partial aggregation for sets of any size.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Each member sets one bit in the bitmap (Sandes, Teodoro and Melo, "Bitmap Filter", 2020).
BITMAP_COLUMNS = ("bitmap0", "bitmap1", "bitmap2", "bitmap3")


def _bitmap_word_index(member: str) -> str:
    return f"pmod(shiftright(xxhash64({member}), 6), {len(BITMAP_COLUMNS)})"


def _bitmap_bit_mask(member: str) -> str:
    return f"shiftleft(1L, int(xxhash64({member}) & 63))"


def bitmap_aggregates(member: str) -> dict[str, str]:
    """Return a SQL aggregate for each 64-bit word of a set's bitmap, keyed by column name."""
    return {
        name: f"bit_or(if({_bitmap_word_index(member)} = {word}, {_bitmap_bit_mask(member)}, 0L))"
        for word, name in enumerate(BITMAP_COLUMNS)
    }


def bitmap_might_contain(member: str) -> Column:
    """Test ``member`` against the row's bitmap, with false positives but no false negatives."""
    cases = " ".join(
        f"WHEN {word} THEN {name}" for word, name in enumerate(BITMAP_COLUMNS)
    )
    return expr(
        f"(CASE {_bitmap_word_index(member)} {cases} END & {_bitmap_bit_mask(member)}) != 0"
    )


def overlap_upper_bound() -> Column:
    """Return an upper bound on a pair's overlap, based on the bitmaps' Hamming distance.

    Each differing bit implies at least one member that is in only one of the two sets.
    """
    hamming_distance = " + ".join(
        f"bit_count({name}_a ^ {name}_b)" for name in BITMAP_COLUMNS
    )
    return expr(
        f"least(size_a, size_b, shiftright(size_a + size_b - ({hamming_distance}), 1))"
    )


def fingerprint(member: str) -> str:
    """Return a SQL aggregate for a set's size and 128-bit hash. Members must be distinct."""
    return (
        f"named_struct('size', count(*), 'high', bit_xor(xxhash64(-1, {member})),"
        f" 'low', bit_xor(xxhash64(-2, {member})))"
    )


def minhash_signature(member: str, num_hashes: int) -> str:
    """Return a SQL aggregate for a MinHash signature of ``num_hashes`` values (Broder, 1997)."""
    min_hashes = ", ".join(
        f"min(xxhash64({seed}, {member}))" for seed in range(num_hashes)
    )
    return f"array({min_hashes})"


def hyperplane_signature(member: str, num_bits: int) -> str:
    """Return a SQL aggregate for a random-hyperplane signature as a bit string (Charikar, 2002).

    Each bit records which side of a hyperplane the set falls on. Hyperplane coordinates are derived
    by hashing the members, so the hyperplanes are never stored.
    """
    bits = ", ".join(
        f"if(sum(shiftright(xxhash64({seed}, {member}), 36)) >= 0, '1', '0')"
        for seed in range(num_bits)
    )
    return f"concat({bits})"
