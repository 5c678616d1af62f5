"""A fixed-size Bloom filter that drops most non-matching rows before a join's shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

_WORD_INDEX_BITS = 18


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Return the rows of ``df`` whose ``column`` value is in ``keys_df``, plus some false positives.

    The broadcast bitmap has at most 2^18 words regardless of the number of keys. Beyond roughly ten
    million keys it saturates and passes almost every row, leaving the filtering to the downstream
    join.
    """
    word_index_col = expr(
        f"shiftrightunsigned(xxhash64({column}), {64 - _WORD_INDEX_BITS}) AS sieve_word"
    )
    bit_mask = f"shiftleft(1L, int(xxhash64({column}) & 63))"
    bitmap_df = keys_df.groupBy(word_index_col).agg(
        expr(f"bit_or({bit_mask}) AS sieve_bits")
    )
    joined_df = df.select("*", word_index_col).join(broadcast(bitmap_df), "sieve_word")
    return joined_df.where(f"sieve_bits & {bit_mask} != 0").select(*df.columns)
