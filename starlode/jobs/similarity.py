"""Jobs that read a ratings file and write sorted ``id_a, id_b, similarity`` rows."""

from pyspark.sql import DataFrame, SparkSession

from starlode.functions.measures import Cosine, Jaccard
from starlode.operators.lsh import Hyperplanes, MinHash, cosine_join, jaccard_join
from starlode.operators.pairs import PAIR_COLUMNS
from starlode.operators.sets import SetFamily
from starlode.scratch import materialize
from starlode.sources.readers import read_interactions
from starlode.sources.writers import validate_output_path, write_triples


def find_jaccard_pairs(
    spark: SparkSession,
    ratings_path: str,
    output_path: str,
    *,
    threshold: float = Jaccard.threshold,
    n_bands: int = MinHash.n_bands,
    band_size: int = MinHash.band_size,
    short_scores: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Write item pairs whose rater sets meet the Jaccard threshold, using MinHash LSH.

    ``short_scores`` writes the similarities in single precision, e.g. ``0.6666667``.
    """
    validate_output_path(spark, output_path, single_file)
    raters = read_raters(spark, ratings_path)
    pairs = jaccard_join(raters, Jaccard(threshold), MinHash(n_bands, band_size))
    if short_scores:
        pairs = pairs.selectExpr(*PAIR_COLUMNS, "float(similarity) AS similarity")
    return publish_pairs(pairs, output_path, single_file)


def find_cosine_pairs(
    spark: SparkSession,
    ratings_path: str,
    output_path: str,
    *,
    threshold: float = Cosine.threshold,
    n_bits: int = Hyperplanes.n_bits,
    n_orders: int = Hyperplanes.n_orders,
    n_neighbors: int = Hyperplanes.n_neighbors,
    single_file: bool = False,
) -> DataFrame:
    """Write item pairs whose rater vectors meet the cosine threshold, using hyperplane LSH."""
    validate_output_path(spark, output_path, single_file)
    raters = read_raters(spark, ratings_path)
    pairs = cosine_join(
        raters, Cosine(threshold), Hyperplanes(n_bits, n_orders, n_neighbors)
    )
    return publish_pairs(pairs, output_path, single_file)


def publish_pairs(
    pairs: DataFrame, output_path: str, single_file: bool = False
) -> DataFrame:
    """Write the result of a similarity join and return the rows written."""
    output_df = materialize(pairs.select(*PAIR_COLUMNS, "similarity"))
    write_triples(output_df, output_path, single_file=single_file)
    return output_df


def read_raters(spark: SparkSession, ratings_path: str) -> SetFamily:
    """Read a ratings file and return the set of users who rated each item."""
    interactions = read_interactions(spark, ratings_path, id_type="bigint")
    return SetFamily.of(interactions, owner="item_id", member="user_id")
