"""Queries for item and reviewer similarity."""

from pyspark.sql import DataFrame, SparkSession

from starlode.functions.measures import Cosine, Jaccard
from starlode.jobs.similarity import find_cosine_pairs, find_jaccard_pairs
from starlode.operators import graph, lsh, similarity
from starlode.operators.lsh import Hyperplanes, MinHash
from starlode.operators.lsh_tuning import recall_by_layout
from starlode.operators.sets import SetFamily
from starlode.scratch import new_scratch_path
from starlode.sources.exports import rating_files
from starlode.sources.tables import load_table
from starlode.sources.writers import write_table

BAND_LAYOUTS = (MinHash(20, 6), MinHash(30, 4), MinHash(40, 3))


def similar_items_jaccard_lsh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file-based job that finds Jaccard-similar item pairs with MinHash LSH."""
    ratings_path = rating_files(spark, data_dir, in_line_order=False)
    return find_jaccard_pairs(spark, ratings_path, new_scratch_path(spark, "pairs"))


def similar_items_cosine_lsh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file-based job that finds cosine-similar item pairs with random hyperplane LSH."""
    ratings_path = rating_files(spark, data_dir, in_line_order=False)
    return find_cosine_pairs(spark, ratings_path, new_scratch_path(spark, "pairs"))


def similar_items_jaccard_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all item pairs whose rater sets have a Jaccard similarity of at least 0.5."""
    return similarity.exact_join(_load_rater_sets(spark, data_dir), Jaccard())


def similar_items_cosine_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all item pairs whose binary rater vectors have a cosine similarity of at least 0.5."""
    return similarity.exact_join(_load_rater_sets(spark, data_dir), Cosine())


def similar_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Jaccard-similar reviewer pairs with at least five reviewed products in common."""
    product_sets = SetFamily.of(
        load_table(spark, data_dir, "reviews"), "reviewer_id", "asin"
    )
    pairs = similarity.exact_join(product_sets, Jaccard(min_common=5))
    return pairs.withColumnsRenamed({"id_a": "reviewer_a", "id_b": "reviewer_b"})


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of 120-value MinHash item signatures for estimating Jaccard similarity."""
    return _write_signature_table(spark, data_dir, MinHash())


def cosine_bit_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of 100-bit item signatures for estimating the angle between rater vectors."""
    return _write_signature_table(spark, data_dir, Hyperplanes())


def jaccard_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unverified candidate item pairs that collide in at least one MinHash band."""
    pairs = lsh.candidate_pairs(_load_rater_sets(spark, data_dir), MinHash())
    return pairs.withColumnRenamed("n_buckets", "n_bands")


def cosine_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unverified cosine candidate pairs and the number of orderings they collide in."""
    pairs = lsh.candidate_pairs(
        _load_rater_sets(spark, data_dir), Hyperplanes(), Cosine()
    )
    return pairs.withColumnRenamed("n_buckets", "n_orders")


def lsh_recall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the recall and candidate count for each LSH band layout."""
    return recall_by_layout(_load_rater_sets(spark, data_dir), BAND_LAYOUTS)


def verify_listed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the item pairs listed as related by the exact similarity of their rater sets."""
    pairs = load_table(spark, data_dir, "listed_pairs")
    return similarity.score_pairs(_load_rater_sets(spark, data_dir), pairs)


def top_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar items for each item, for related-product recommendations."""
    neighbors = similarity.top_k_similar(_load_rater_sets(spark, data_dir), k=10)
    return neighbors.withColumnRenamed("owner", "item_id")


def similar_item_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product editions and near-duplicates into connected components of similar pairs."""
    groups = graph.similarity_groups(_load_rater_sets(spark, data_dir), Jaccard())
    return groups.withColumnRenamed("owner", "item_id")


def _load_rater_sets(spark: SparkSession, data_dir: str) -> SetFamily:
    return SetFamily.of(
        load_table(spark, data_dir, "ratings"), owner="item_id", member="user_id"
    )


def _write_signature_table(
    spark: SparkSession, data_dir: str, scheme: lsh.LshScheme
) -> DataFrame:
    signatures = lsh.signatures(_load_rater_sets(spark, data_dir), scheme)
    item_signatures = signatures.selectExpr(
        "owner AS item_id", "size AS n_raters", "signature"
    )
    return write_table(item_signatures, new_scratch_path(spark, "signatures"))
