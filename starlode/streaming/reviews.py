"""Running rating aggregates over a stream of reviews."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starlode.functions.ratings import utc_month
from starlode.operators import aggregates, ingest
from starlode.operators.aggregates import rating_avg, rating_totals
from starlode.scratch import materialize
from starlode.sources.store import Change, upsert
from starlode.sources.writers import is_complete_output_dir, write_table
from starlode.streaming.base import StreamingJob


class ProductRatings(StreamingJob):
    """Aggregates ratings by product from a ``readStream.text`` of JSON Lines review files.

    Malformed lines are written to ``quarantine_path``, in one folder per batch.

    Output columns: ``asin, n_reviews, rating_avg``.
    """

    def __init__(self, spark: SparkSession, path: str, quarantine_path: str):
        super().__init__(spark, path)
        self._quarantine_path = quarantine_path

    def prepare(self, stream: DataFrame) -> DataFrame:
        lines = stream.selectExpr(
            "_metadata.file_path AS file_name", "value AS raw_line"
        )
        return ingest.clear_valid_raw_lines(
            ingest.classify_json(lines, ingest.REVIEW_JSON_FIELDS)
        )

    def changes(self, batch: DataFrame, batch_id: int) -> Mapping[str, Change]:
        quarantine_dir = f"{self._quarantine_path}/batch_id={batch_id}"
        if not is_complete_output_dir(self.spark, quarantine_dir):
            write_table(
                batch.where("status = 'bad'").select("file_name", "raw_line"),
                quarantine_dir,
            )
        deltas = rating_totals(batch.where("status = 'ok'"))
        totals = aggregates.merge_totals(
            self.store.read("totals", like=deltas), deltas, "asin"
        )
        return {"totals": upsert(totals, ["asin"])}

    def result(self) -> DataFrame:
        return self.store.read("totals").select("asin", "n_reviews", rating_avg())


class BrandRatings(StreamingJob):
    """Aggregates ratings by brand from a stream of reviews and static product metadata.

    Output columns: ``brand, n_matches, rating_avg``.
    """

    def __init__(self, spark: SparkSession, path: str, metadata: DataFrame):
        super().__init__(spark, path)
        self._listings = materialize(aggregates.count_brand_listings(metadata))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("asin", "overall")

    def changes(self, batch: DataFrame, batch_id: int) -> Mapping[str, Change]:
        deltas = aggregates.brand_totals(rating_totals(batch), self._listings)
        totals = aggregates.merge_totals(
            self.store.read("totals", like=deltas), deltas, "brand"
        )
        return {"totals": upsert(totals, ["brand"])}

    def result(self) -> DataFrame:
        totals = self.store.read("totals").withColumnRenamed("n_reviews", "n_matches")
        return totals.select("brand", "n_matches", rating_avg())


class MonthlyProductRatings(StreamingJob):
    """Aggregates ratings by product and month, deduplicating redelivered reviews.

    There is no watermark, because a review must update its month no matter how late it arrives. The
    state therefore retains every review's deduplication key, so use the RocksDB state store.

    Output columns: ``asin, review_month, n_reviews, rating_avg``.
    """

    output_mode = "update"
    _KEYS = ("asin", "review_month")

    def prepare(self, stream: DataFrame) -> DataFrame:
        # State keys are compared as bytes, so add zero to normalize -0.0 to 0.0.
        reviews = stream.dropna(subset=["asin", "overall", "review_time"]).selectExpr(
            "asin", "reviewer_id", "review_time", "overall + 0D AS overall"
        )
        deduplicated = reviews.dropDuplicates().withColumn(
            "review_month", utc_month("review_time")
        )
        return rating_totals(deduplicated, self._KEYS)

    def changes(self, batch: DataFrame, batch_id: int) -> Mapping[str, Change]:
        return {"totals": upsert(batch, self._KEYS)}

    def result(self) -> DataFrame:
        return self.store.read("totals").select(*self._KEYS, "n_reviews", rating_avg())
