"""Groups near-duplicate documents using SuperMinHash, banding, exact verification and union-find.

Documents with identical shingle sets are collapsed into one node up front, so exact duplicates cost
one row each. Texts are read a second time only for nodes that share a bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, struct, to_json

from starlode.llm import superminhash
from starlode.llm.arrays import (
    list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    run_start_mask,
    segment_sums,
)
from starlode.llm.corpus import DOC_KEY, NULL_ID_SENTINEL, keyed, doc_join_condition
from starlode.llm.linking import find_similarity_components
from starlode.llm.sieve import apply_bloom_filter
from starlode.llm.tasks import map_in_chunks
from starlode.llm.words import Words
from starlode.operators.ranking import top_per_key
from starlode.operators.skew import KeyStats
from starlode.scratch import materialize, materialize_with_cleanup, release

_SKETCHES_SCHEMA = "doc_id long, doc long, variant int, n_shingles long, sums array<long>, buckets array<long>"


@dataclass(frozen=True)
class NearDedupSettings:
    """Documents match if their ``width``-word shingles have Jaccard similarity >= ``percent``.

    Words are split on ASCII whitespace and ASCII-lowercased; shingles are compared by 64-bit hash.
    The default bands miss a pair with probability 3e-6 at 80% similarity and 7e-9 at 85%.
    """

    width: int = 5
    percent: int = 80
    n_bands: int = 32
    band_size: int = 5


def find_near_duplicate_groups(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` and the document key for every row.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    A text shorter than a shingle becomes a single shingle; a text without words matches nothing.
    Null ids sort last. If different texts share an id and a group, only one of them is kept.
    Duplicate rows get the same result, and empty input gives empty output. Texts are never
    truncated, so memory use grows with text length.
    """
    return materialize_with_cleanup(docs.sparkSession, partial(_groups, docs, settings))


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return one row of ``docs`` per near-duplicate group, with all its columns."""
    kept_keys = (
        find_near_duplicate_groups(docs, settings)
        .where("kept")
        .select(*DOC_KEY)
        .distinct()
    )
    row_struct = struct(docs["*"]).alias("row")
    rows = docs.join(kept_keys, doc_join_condition(docs, kept_keys)).select(
        *(kept_keys[name] for name in DOC_KEY), row_struct
    )
    return top_per_key(rows, DOC_KEY, [F.hash(to_json("row"))], 1).select("row.*")


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, concatenated, and the count per text."""
    shingles, counts = Words.of(pc.ascii_lower(texts)).shingles(width)
    offsets = lengths_to_offsets(counts).tolist()
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    text_indices = lengths_to_parent_indices(counts)
    is_first = run_start_mask(text_indices, shingles)
    return shingles[is_first], np.bincount(text_indices[is_first], minlength=len(texts))


def _groups(docs: DataFrame, settings: NearDedupSettings) -> DataFrame:
    texts = keyed(docs).withColumn("doc_id", col("doc_id").cast("long"))
    sketches = map_in_chunks(
        texts, partial(_compute_sketches, settings), _SKETCHES_SCHEMA
    )
    sketches = materialize(sketches.withColumn("row", monotonically_increasing_id()))

    duplicate_sets = KeyStats.of(
        sketches.where("n_shingles > 0"), "sums", min_size=2, node="min(row)"
    )
    doc_nodes = materialize(
        duplicate_sets.attach(sketches, "node", how="left").selectExpr(
            "doc_id",
            *DOC_KEY,
            "n_shingles",
            "row",
            "coalesce(node, row) AS node",
            "if(n_shingles > 0 AND coalesce(node = row, true), buckets, NULL) AS buckets",
        )
    )
    release(sketches)

    def fetch_shingle_sets(nodes: DataFrame) -> DataFrame:
        requested = materialize(
            doc_nodes.selectExpr("row AS node", *DOC_KEY).join(
                nodes, "node", "left_semi"
            )
        )
        node_texts = apply_bloom_filter(texts, requested, "doc").join(
            requested, list(DOC_KEY)
        )
        node_texts = node_texts.dropDuplicates(list(DOC_KEY)).select("node", "text")
        return map_in_chunks(
            node_texts, partial(_sets, settings), "node long, content array<long>"
        )

    components = find_similarity_components(
        doc_nodes.select("node", "buckets"), fetch_shingle_sets, settings.percent
    )
    node_stats = KeyStats.of(doc_nodes, "node", min_size=2)
    doc_components = materialize(
        node_stats.join(doc_nodes, components, "left").selectExpr(
            "doc_id", *DOC_KEY, "n_shingles", "coalesce(component, node) AS component"
        )
    )
    release(doc_nodes)
    component_stats = KeyStats.of(
        doc_components, "component", min_size=2, leader="min(struct(doc, variant))"
    )
    return component_stats.attach(doc_components, "leader", how="left").selectExpr(
        "doc_id",
        "n_shingles",
        f"if(leader.doc < {NULL_ID_SENTINEL}, leader.doc, doc_id) AS component_id",
        "coalesce(leader = struct(doc, variant), true) AS kept",
        *DOC_KEY,
    )


def _compute_sketches(
    settings: NearDedupSettings, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Compute each text's LSH buckets and two hash sums that fingerprint its shingle set."""
    shingles, sizes = compute_shingle_sets(batch["text"], settings.width)
    signature_length = settings.n_bands * settings.band_size
    signatures = superminhash.signatures(
        shingles, lengths_to_parent_indices(sizes), len(sizes), signature_length
    )
    matrices = {
        "sums": segment_sums(np.column_stack([shingles, mix64(shingles)]), sizes).view(
            np.int64
        ),
        "buckets": superminhash.band_buckets(signatures, settings.n_bands),
    }
    result = batch.drop_columns("text").append_column("n_shingles", pa.array(sizes))
    for name, matrix in matrices.items():
        list_column = list_array(matrix.ravel(), np.full(len(sizes), matrix.shape[1]))
        result = result.append_column(name, list_column)
    yield result


def _sets(
    settings: NearDedupSettings, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    shingles, sizes = compute_shingle_sets(batch["text"], settings.width)
    shingle_sets = list_array(shingles.view(np.int64), sizes)
    yield pa.record_batch({"node": batch["node"], "content": shingle_sets})
