"""Job that finds related products in review files, using the other jobs' integer id encoding."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starlode.functions.measures import Jaccard
from starlode.functions.text import itemset_label
from starlode.jobs.reports import export_ratings
from starlode.jobs.similarity import read_raters
from starlode.operators.dictionary import Dictionary
from starlode.operators.itemsets import frequent_itemsets, format_itemsets
from starlode.operators.sets import Occurrences, SetFamily
from starlode.operators.similarity import exact_join
from starlode.scratch import materialize
from starlode.session import run_concurrently
from starlode.sources import readers, writers
from starlode.sources.filesystem import HadoopPath


def find_related_products(
    spark: SparkSession,
    reviews_path: str,
    output_folder: str,
    *,
    threshold: float = Jaccard.threshold,
    support: int = 50,
) -> DataFrame:
    """Write product pairs with similar reviewer sets, and frequently co-reviewed itemsets.

    Output is staged, so the directory only appears once complete. It contains the integer-id
    ``ratings``, the ``users`` and ``items`` dictionaries, the CSV directory ``similar`` sorted by
    both ASINs, and the itemset report ``frequent.txt``. Returns
    ``kind, itemset, item_ids, support, similarity``.
    """
    with HadoopPath(spark.sparkContext, output_folder).staged() as staging_dir:
        reviews = readers.read_json_lines(
            spark, reviews_path, readers.AUTHORED_REVIEW_SCHEMA
        )
        export_ratings(reviews, str(staging_dir))
        raters = read_raters(spark, f"{staging_dir}/ratings")
        asins = Dictionary.read(spark, f"{staging_dir}/items")
        similar_pairs, itemsets = run_concurrently(
            spark,
            partial(
                _publish_pairs,
                raters,
                Jaccard(threshold),
                asins,
                f"{staging_dir}/similar",
            ),
            partial(
                _publish_itemsets, raters, support, asins, f"{staging_dir}/frequent.txt"
            ),
        )
    return similar_pairs.unionByName(itemsets, allowMissingColumns=True)


def _publish_pairs(
    raters: SetFamily, measure: Jaccard, asins: Dictionary, path: str
) -> DataFrame:
    encoded_pairs = materialize(exact_join(raters, measure))
    pairs = materialize(asins.decode(encoded_pairs, asin_a="id_a", asin_b="id_b"))
    asin_columns = ["asin_a", "asin_b"]
    writers.write_sorted_csv(
        pairs.select(*asin_columns, "similarity"), path, asin_columns
    )
    return (
        pairs.selectExpr("*", "array(asin_a, asin_b) AS items")
        .withColumn("itemset", itemset_label())
        .selectExpr(
            "'similar' AS kind",
            "itemset",
            "array(id_a, id_b) AS item_ids",
            "n_common AS support",
            "similarity",
        )
    )


def _publish_itemsets(
    raters: SetFamily, support: int, asins: Dictionary, path: str
) -> DataFrame:
    encoded = frequent_itemsets(Occurrences(raters.cells), support)
    decoded = asins.decode_lists(
        encoded.withColumnRenamed("items", "item_ids"), "item_ids", "items"
    )
    itemsets = materialize(format_itemsets(decoded))
    writers.write_itemset_report(itemsets, path)
    return itemsets.selectExpr("'frequent' AS kind", "itemset", "item_ids", "support")
