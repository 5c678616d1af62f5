"""Nested views of user-item interactions: baskets, rating profiles and sparse vectors.

These views are for export only. No algorithm in the library reads them, because a key's entire
list must fit in one row. Each has a paginated variant for lists that are too long for a row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, sort_array

from starlode.operators.dictionary import Dictionary, build_dictionaries
from starlode.operators.ranking import number_rows_per_key
from starlode.operators.ratings import RATING_KEYS


def filter_valid_ids(interactions: DataFrame) -> DataFrame:
    """Keep the interactions whose string ids are neither null nor empty."""
    return interactions.where("user_id != '' AND item_id != ''")


def collect_sorted_lists(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Collect each key's distinct values, in ascending order, into the array ``output_col``.

    Range partitioning by key and value keeps a typical key in one partition and spreads a hot key
    across tasks, which deduplicate and pre-aggregate it. Only the partial lists are then merged.
    """
    deduplicated = (
        df.select(*keys, value_col).repartitionByRange(*keys, value_col).distinct()
    )
    return deduplicated.groupBy(*keys).agg(
        sort_array(collect_list(value_col)).alias(output_col)
    )


def collect_paged_lists(
    df: DataFrame, key: str, value_col: str, output_col: str, page_size: int
) -> DataFrame:
    """Paginate :func:`collect_sorted_lists` into rows of at most ``page_size`` values.

    ``page`` is zero-based. Positions come from a global row numbering, so no task has to hold more
    than one page of a key.
    """
    if page_size < 1:
        raise ValueError(f"page_size must be at least 1, got {page_size}")
    numbered = number_rows_per_key(
        df.select(key, value_col).dropna().distinct(), key, value_col, "position"
    )
    pages = numbered.groupBy(key, expr(f"position div {page_size} AS page"))
    return pages.agg(sort_array(collect_list(value_col)).alias(output_col))


def build_profiles(ratings: DataFrame) -> DataFrame:
    """Collect ratings per user and per item, as ``axis, owner_id, profile, n_ratings``.

    ``ratings`` must have one row per user and item.
    """
    profiles = collect_sorted_lists(
        _profile_entries(ratings), ["axis", "owner_id"], "entry", "profile"
    )
    return profiles.selectExpr("*", "bigint(size(profile)) AS n_ratings")


def build_profile_pages(ratings: DataFrame, page_size: int) -> DataFrame:
    """Paginate :func:`build_profiles`, returning ``axis, owner_id, page, profile``."""
    entries = _profile_entries(ratings).selectExpr(
        "struct(axis, owner_id) AS owner", "entry"
    )
    pages = collect_paged_lists(entries, "owner", "entry", "profile", page_size)
    return pages.select("owner.*", "page", "profile")


def matrix_cells(ratings: DataFrame) -> DataFrame:
    """Return ``user_id, item_id, user_idx, item_idx`` per nonzero of the binary user-item matrix."""
    interactions, user_dict, item_dict = _with_dictionaries(ratings)
    return item_dict.encode(user_dict.encode(interactions.distinct())).select(
        *RATING_KEYS, "user_idx", "item_idx"
    )


def sparse_item_vectors(ratings: DataFrame) -> DataFrame:
    """Return ``item_id, item_idx, n_dims, user_idxs, norm`` per column of the user-item matrix."""
    interactions, user_dict, item_dict = _with_dictionaries(ratings)
    vectors = collect_sorted_lists(
        user_dict.encode(interactions), ["item_id"], "user_idx", "user_idxs"
    )
    return vectors.join(item_dict.table, "item_id").selectExpr(
        "item_id",
        "item_idx",
        f"{len(user_dict)}L AS n_dims",
        "user_idxs",
        "sqrt(size(user_idxs)) AS norm",
    )


def item_vector_pages(ratings: DataFrame, page_size: int) -> DataFrame:
    """Paginate the sparse item vectors, returning ``item_id, item_idx, n_dims, page, user_idxs``."""
    interactions, user_dict, item_dict = _with_dictionaries(ratings)
    pages = collect_paged_lists(
        user_dict.encode(interactions), "item_id", "user_idx", "user_idxs", page_size
    )
    n_dims_expr = f"{len(user_dict)}L AS n_dims"
    return item_dict.encode(pages).selectExpr(
        "item_id", "item_idx", n_dims_expr, "page", "user_idxs"
    )


def _profile_entries(ratings: DataFrame) -> DataFrame:
    return ratings.selectExpr(
        """stack(2, 'user', user_id, named_struct('other_id', item_id, 'rating', rating),
                    'item', item_id, named_struct('other_id', user_id, 'rating', rating))
           AS (axis, owner_id, entry)"""
    )


def _with_dictionaries(ratings: DataFrame) -> tuple[DataFrame, Dictionary, Dictionary]:
    interactions = ratings.select(*RATING_KEYS).dropna()
    return interactions, *build_dictionaries(
        interactions, user_id="user_idx", item_id="item_idx"
    )
