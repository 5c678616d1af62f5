"""Streaming jobs match batch results after failures just before and just after a commit."""

import pytest
from pyspark.errors import StreamingQueryException

from starlode.jobs.models import load_model
from starlode.operators.ingest import REVIEW_JSON_FIELDS, classify_json
from starlode.operators.lsh import jaccard_join
from starlode.operators.neighborhood import ItemBasedModel
from starlode.operators.ratings import build_training_set
from starlode.operators.sets import SetFamily
from starlode.plans import updates, updates_sql
from starlode.plans.similarity import similar_items_jaccard_lsh
from starlode.sources.tables import load_feed, load_table, load_tables
from starlode.streaming.mining import SimilarItems, WatchSetSupport
from starlode.streaming.ratings import (
    IncrementalAlsRefresh,
    LatestRatings,
    PredictionMonitor,
)
from starlode.streaming.replay import replay
from starlode.streaming.reviews import (
    BrandRatings,
    MonthlyProductRatings,
    ProductRatings,
)
from tests.helpers import assert_optimal_factors, collect_sorted, table, vectors
from tests.sql_check import assert_same_table, run_sql


class Stop(Exception):
    pass


@pytest.fixture
def interrupted(spark, tmp_path):
    """Stream rows in three micro-batches, restarting after a pre- and a post-commit failure."""

    def run(job_factory, input_df, file_format="parquet"):
        landing_dir = str(tmp_path / "landing")
        input_df.repartition(3).write.save(landing_dir, file_format)
        reader = spark.readStream.option("maxFilesPerTrigger", 1).schema(
            input_df.schema
        )
        for failure_point in ("before", "after"):
            job = job_factory(str(tmp_path / "store"))
            job.store.commit = make_failing_commit(job.store.commit, failure_point)
            with pytest.raises(StreamingQueryException, match="Stop"):
                job.start(reader.load(landing_dir, file_format)).awaitTermination()
        job = job_factory(str(tmp_path / "store"))
        job.start(reader.load(landing_dir, file_format)).awaitTermination()
        assert job.store.properties["batch_id"] == 2
        return job

    return run


def make_failing_commit(commit, failure_point):
    def failing_commit(changes, batch_id):
        if batch_id != 1 or failure_point == "after":
            commit(changes, batch_id=batch_id)
        if batch_id == 1:
            raise Stop

    return failing_commit


def assert_result_matches_sql(job, sql, data_dir):
    result = job.result().toArrow()
    assert_same_table(result, run_sql(sql, data_dir).select(result.column_names))


def test_product_ratings(spark, interrupted, awkward_dir, tmp_path):
    lines = load_feed(spark, awkward_dir, "json_lines", "reviews")
    quarantine_dir = f"{tmp_path}/bad"
    text_df = lines.selectExpr("raw_line AS value")
    job = interrupted(
        lambda path: ProductRatings(spark, path, quarantine_dir), text_df, "text"
    )
    assert_result_matches_sql(job, updates_sql.STREAM_PRODUCT_RATINGS, awkward_dir)
    invalid_df = classify_json(lines, REVIEW_JSON_FIELDS).where("status = 'bad'")
    quarantined_df = spark.read.parquet(quarantine_dir)
    assert collect_sorted(quarantined_df.select("raw_line")) == collect_sorted(
        invalid_df.select("raw_line")
    )


def test_brand_ratings(spark, interrupted, awkward_dir):
    reviews, metadata = load_tables(spark, awkward_dir, "reviews", "product_meta")
    job = interrupted(lambda path: BrandRatings(spark, path, metadata), reviews)
    assert_result_matches_sql(job, updates_sql.STREAM_BRAND_RATINGS, awkward_dir)


def test_monthly_ratings(spark, interrupted, awkward_dir):
    reviews = load_table(spark, awkward_dir, "reviews")
    job = interrupted(lambda path: MonthlyProductRatings(spark, path), reviews)
    assert_result_matches_sql(
        job, updates_sql.STREAM_MONTHLY_PRODUCT_RATINGS, awkward_dir
    )


def test_latest_ratings(spark, interrupted, awkward_dir):
    rating_updates = load_table(spark, awkward_dir, "rating_updates")
    job = interrupted(lambda path: LatestRatings(spark, path), rating_updates)
    assert_result_matches_sql(job, updates_sql.STREAM_LATEST_RATINGS, awkward_dir)


def test_watch_set_support(spark, interrupted, awkward_dir):
    interactions, watch_sets = load_tables(
        spark, awkward_dir, "interactions", "watch_sets"
    )
    job = interrupted(
        lambda path: WatchSetSupport(spark, path, watch_sets), interactions
    )
    assert_result_matches_sql(job, updates_sql.STREAM_WATCH_SET_SUPPORT, awkward_dir)


def test_prediction_monitor(spark, interrupted, awkward_dir):
    ratings, rating_updates = load_tables(
        spark, awkward_dir, "ratings", "rating_updates"
    )
    model = ItemBasedModel(build_training_set(ratings))
    job = interrupted(
        lambda path: PredictionMonitor(spark, path, model), rating_updates
    )
    assert_result_matches_sql(job, updates_sql.STREAM_PREDICTION_MONITOR, awkward_dir)
    assert job.predictions().groupBy("update_no").count().where("count > 1").isEmpty()


def test_similar_items(spark, interrupted, awkward_dir):
    ratings = load_table(spark, awkward_dir, "ratings")
    job = interrupted(lambda path: SimilarItems(spark, path), ratings)
    batch_df = jaccard_join(SetFamily.of(ratings, "item_id", "user_id")).drop(
        "n_common"
    )
    assert collect_sorted(job.result()) == collect_sorted(batch_df)


def test_pair_is_removed_when_similarity_drops_below_threshold(spark, tmp_path):
    schema = "user_id bigint, item_id bigint"
    landing_dir = str(tmp_path / "landing")
    for rows, expected in ([(1, 10), (1, 20)], [(10, 20, 1.0)]), (
        [(2, 10), (3, 10)],
        [],
    ):
        table(spark, schema, rows).write.mode("append").parquet(landing_dir)
        job = SimilarItems(spark, str(tmp_path / "store"))
        job.start(
            spark.readStream.schema(schema).parquet(landing_dir)
        ).awaitTermination()
        assert collect_sorted(job.result()) == expected


def test_replayed_similar_items_match_batch_result(spark, data_dir):
    streamed_df = updates.stream_similar_items(spark, data_dir)
    assert collect_sorted(streamed_df) == collect_sorted(
        similar_items_jaccard_lsh(spark, data_dir)
    )


def test_factor_refresh_resumes_and_refit_covers_all_ratings(
    spark, interrupted, awkward_dir
):
    ratings, rating_updates = load_tables(
        spark, awkward_dir, "ratings", "rating_updates"
    )
    job = interrupted(
        lambda path: IncrementalAlsRefresh(spark, path, ratings, refit_every=3),
        rating_updates,
    )
    merged = run_sql(updates_sql.MERGE_RATING_UPDATES, awkward_dir).to_pylist()
    model = load_model(spark, job.store.path)
    current_ratings = [
        (row["user_id"], row["item_id"], row["rating"]) for row in merged
    ]
    assert_optimal_factors(vectors(model.users), vectors(model.items), current_ratings)


def test_factor_refresh_updates_only_affected_users_and_items(
    spark, awkward_dir, tmp_path
):
    job = IncrementalAlsRefresh(
        spark, str(tmp_path), load_table(spark, awkward_dir, "ratings")
    )
    before = {row[:2]: row[2:] for row in job.result().collect()}
    rows = [(1, 5000, 101, 5), (2, 5000, 6000, 1), (3, 7, 6000, 2)]
    rating_updates = table(
        spark, "update_no bigint, user_id bigint, item_id bigint, rating int", rows
    )
    after = {
        row[:2]: row[2:]
        for row in replay(job, rating_updates, "update_no", n_batches=1).collect()
    }
    changed_keys = {key for key in after if after[key] != before.get(key)}
    assert changed_keys == {("user", 5000), ("user", 7), ("item", 101), ("item", 6000)}
    user_factors = vectors(load_model(spark, str(tmp_path)).users)
    assert_optimal_factors(
        {6000: after["item", 6000][1]}, user_factors, [(6000, 5000, 1), (6000, 7, 2)]
    )
