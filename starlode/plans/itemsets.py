"""Queries on baskets, frequent itemsets and association rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, sort_array

from starlode.functions.text import itemset_label
from starlode.jobs import reports
from starlode.operators import apriori, containment, rules
from starlode.operators.aggregates import count_brand_listings
from starlode.operators.baskets import (
    filter_valid_ids,
    collect_paged_lists,
    collect_sorted_lists,
)
from starlode.operators.frequent_pairs import PairSearch, frequent_pairs
from starlode.operators.itemsets import (
    frequent_items,
    frequent_itemsets,
    format_itemsets,
    sample_baskets,
)
from starlode.operators.sets import Occurrences
from starlode.operators.skew import skew_join
from starlode.scratch import materialize, new_scratch_path
from starlode.sources import exports
from starlode.sources.tables import load_table

# Minimum support, counted in users for product sets and in products for user sets.
MIN_PRODUCT_SUPPORT = 50
MIN_USER_SUPPORT = 40
MIN_CONFIDENCE = 0.5
N_CHUNKS = 4
PAGE_SIZE = 1000

IS_FREQUENT = f"support >= {MIN_PRODUCT_SUPPORT} AS is_frequent"


def user_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the set of products for each user."""
    baskets = collect_sorted_lists(
        _load_interactions(spark, data_dir), ["user_id"], "item_id", "item_ids"
    )
    return baskets.selectExpr("*", "bigint(size(item_ids)) AS n_items")


def item_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index from each product to its set of users."""
    baskets = collect_sorted_lists(
        _load_interactions(spark, data_dir), ["item_id"], "user_id", "user_ids"
    )
    return baskets.selectExpr("*", "bigint(size(user_ids)) AS n_users")


def item_basket_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index in pages of 1,000 users, for products too popular for one row."""
    return collect_paged_lists(
        _load_interactions(spark, data_dir), "item_id", "user_id", "user_ids", PAGE_SIZE
    )


def frequent_product_sets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all sets of frequently co-reviewed products from CSV files and write the report."""
    return _write_itemset_report(spark, data_dir, 1, MIN_PRODUCT_SUPPORT)


def frequent_reviewer_sets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all sets of users with many products in common from CSV files and write the report."""
    return _write_itemset_report(spark, data_dir, 2, MIN_USER_SUPPORT)


def frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return individually frequent products with the fraction of baskets containing each."""
    return frequent_items(
        _load_interactions(spark, data_dir), "item_id", "user_id", MIN_PRODUCT_SUPPORT
    )


def frequent_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that are frequently reviewed by the same users."""
    return frequent_pairs(
        _load_product_occurrences(spark, data_dir), MIN_PRODUCT_SUPPORT
    )


def frequent_brand_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brand pairs whose shared customer count meets the minimum support."""
    interactions = _load_interactions(spark, data_dir).selectExpr(
        "user_id", "item_id AS asin"
    )
    listings = count_brand_listings(load_table(spark, data_dir, "product_meta"))
    user_brands = skew_join(interactions, listings, "asin")
    pairs = frequent_pairs(
        Occurrences.of(user_brands, "brand", "user_id"), MIN_PRODUCT_SUPPORT
    )
    return pairs.selectExpr("item_a AS brand_a", "item_b AS brand_b", "support")


def candidate_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product triples whose pairs are all frequent, even if the triple itself is not."""
    products = _load_product_occurrences(spark, data_dir)
    pairs = PairSearch(products, MIN_PRODUCT_SUPPORT).frequent_pairs()
    triples = apriori.generate_next_level(
        products, pairs.withColumn("items", array("owner_a", "owner_b"))
    )
    return triples.withColumn("items", sort_array("items")).selectExpr(
        *(f"items[{i}] AS item_{suffix}" for i, suffix in enumerate("abc")),
        "support",
        "min_subset_support AS min_pair_support",
        IS_FREQUENT,
    )


def watch_set_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact support of each watch set."""
    supports = containment.with_support(
        _load_product_occurrences(spark, data_dir), _load_watch_sets(spark, data_dir)
    )
    return supports.selectExpr(
        "set_id", "size(items) AS set_size", "support", IS_FREQUENT
    )


def watch_set_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose basket contains each watch set, with a count of their other items."""
    products = _load_product_occurrences(spark, data_dir)
    matches = containment.join_containing_baskets(
        products, _load_watch_sets(spark, data_dir)
    )
    matches = matches.selectExpr("set_id", "member", "size(items) AS set_size")
    return products.members.attach(matches, "size").selectExpr(
        "set_id", "member AS user_id", "size - set_size AS n_other_items"
    )


def frequent_sets_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent product sets separately for each category in a single run."""
    interactions = load_table(spark, data_dir, "interactions")
    return reports.publish_itemsets_by_category(
        interactions, MIN_PRODUCT_SUPPORT, new_scratch_path(spark, "sets")
    )


def chunk_candidate_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product sets frequent in any of four basket partitions, with their global support."""
    itemsets = apriori.partitioned_candidates(
        _load_product_occurrences(spark, data_dir), MIN_PRODUCT_SUPPORT, N_CHUNKS
    )
    return format_itemsets(itemsets).selectExpr("*", IS_FREQUENT)


def sampled_frequent_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frequent product sets from a 50% random sample of baskets."""
    sample = sample_baskets(_load_interactions(spark, data_dir), "user_id", 0.5)
    itemsets = frequent_itemsets(
        Occurrences.of(sample, "item_id", "user_id"), MIN_PRODUCT_SUPPORT // 2
    )
    return format_itemsets(itemsets.selectExpr("items", "2 * support AS est_support"))


def closed_frequent_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed frequent product sets, flagging those that are maximal."""
    return format_itemsets(
        rules.closed_itemsets(
            _mine_frequent_sets(_load_product_occurrences(spark, data_dir))
        )
    )


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules that predict a reviewed product from a set of other products."""
    mined_rules = _mine_rules(_load_product_occurrences(spark, data_dir))
    return mined_rules.select(itemset_label().alias("antecedent"), "*").drop("items")


def basket_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three products per user from the association rules their basket matches."""
    products = _load_product_occurrences(spark, data_dir)
    recommendations = rules.apply_rules(
        products, materialize(_mine_rules(products)), k=3
    )
    return recommendations.withColumnsRenamed({"member": "user_id", "item": "item_id"})


def _load_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_ids(load_table(spark, data_dir, "interactions"))


def _load_product_occurrences(spark: SparkSession, data_dir: str) -> Occurrences:
    return Occurrences.of(
        _load_interactions(spark, data_dir), owner="item_id", member="user_id"
    )


def _load_watch_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    watch_sets = load_table(spark, data_dir, "watch_sets")
    return watch_sets.select("set_id", containment.as_itemset("item_ids"))


def _mine_frequent_sets(products: Occurrences) -> DataFrame:
    return materialize(frequent_itemsets(products, MIN_PRODUCT_SUPPORT))


def _mine_rules(products: Occurrences) -> DataFrame:
    return rules.derive_rules(
        _mine_frequent_sets(products), products.members.n_keys, MIN_CONFIDENCE
    )


def _write_itemset_report(
    spark: SparkSession, data_dir: str, case: int, min_support: int
) -> DataFrame:
    input_path = exports.export_interactions(spark, data_dir)
    report_path = new_scratch_path(spark, "itemsets") + ".txt"
    return reports.report_frequent_sets(
        spark, case, input_path, min_support, report_path
    )
