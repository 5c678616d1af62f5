"""Corpus table schemas, document keys, and sampling of labeled documents."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, xxhash64

from starlode.llm.tasks import release_memory, ship_package

Model = TypeVar("Model")

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Composite key that identifies and orders documents: the id (nulls last), then a hash of the text.
DOC_KEY = ("doc", "variant")
NULL_ID_SENTINEL = 2**63 - 1


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from a corpus directory using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def doc_key_columns(docs: DataFrame) -> list[Column]:
    """Return the column expressions that compute :data:`DOC_KEY` for a document table."""
    return [
        coalesce(docs["doc_id"].cast("long"), lit(NULL_ID_SENTINEL)),
        F.hash(coalesce(docs["text"], lit(""))),
    ]


def keyed(docs: DataFrame) -> DataFrame:
    """Select ``doc_id, doc, variant, text``, replacing null text with an empty string."""
    key_columns = (
        column.alias(name) for column, name in zip(doc_key_columns(docs), DOC_KEY)
    )
    return docs.select("doc_id", *key_columns, coalesce("text", lit("")).alias("text"))


def doc_join_condition(docs: DataFrame, results: DataFrame) -> list[Column]:
    """Build the condition joining documents to keyed results, regardless of their other columns."""
    return [
        column == results[name] for column, name in zip(doc_key_columns(docs), DOC_KEY)
    ]


def held_out(n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the holdout fold, one of ``n_folds``.

    No model is trained on this fold. Null ids are always held out.
    """
    return expr(f"coalesce(crc32(string(doc_id)) % {n_folds} = 0, true)")


@dataclass(frozen=True)
class LabeledSample:
    """A sample of untruncated texts and their 0/1 labels, small enough to fit in one task."""

    texts: pa.Array
    labels: np.ndarray


def fit_on_sample(
    fit: Callable[[LabeledSample], Model],
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 32 << 20,
) -> Model:
    """Fit a model on a sample of the documents labeled 0 or 1 in ``labels`` (``doc_id, label``).

    Up to ``max_rows`` documents are sampled in id hash order, skipping any text that would push the
    total size over ``max_bytes``. An id with both labels is treated as 1. Training runs on an
    executor, and only the model is returned to the driver.
    """
    sort_keys = [xxhash64("doc"), *DOC_KEY]
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND int(label) IN (0, 1)")
        .groupBy(col("doc_id").cast("long").alias("doc"))
        .agg(expr("max(int(label)) AS label"))
        .orderBy(*sort_keys[:2])
        .limit(max_rows)
    )
    labeled_docs = keyed(docs).join(broadcast(sampled_labels), "doc").distinct()
    sorted_docs = labeled_docs.repartition(1).sortWithinPartitions(*sort_keys)

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = [pa.array([], pa.string())]
        label_values = []
        remaining_bytes = max_bytes
        for batch in batches:
            selected_indices = []
            for i, n_bytes in enumerate(batch["n_bytes"].to_pylist()):
                if n_bytes <= remaining_bytes and len(label_values) < max_rows:
                    remaining_bytes -= n_bytes
                    selected_indices.append(i)
                    label_values.append(batch["label"][i].as_py())
            texts.append(
                batch["text"]
                .take(pa.array(selected_indices, pa.int32()))
                .cast(pa.string())
            )
        model = fit(
            LabeledSample(pa.concat_arrays(texts), np.array(label_values, np.int32))
        )
        texts.clear()
        release_memory()
        yield pa.record_batch({"model": [pickle.dumps(model)]})

    ship_package(docs.sparkSession)
    training_df = sorted_docs.selectExpr(
        "text", "label", "octet_length(text) AS n_bytes"
    )
    model_rows = (
        training_df.mapInArrow(train, "model binary").collect()
        or next(train([])).to_pylist()
    )
    return pickle.loads(model_rows[0]["model"])
