"""Exact BM25 ranking that uses Bloom signatures to prune most documents without reading them.

The index is a table of *segments*, each holding the :mod:`~starlode.llm.signatures` of a few
thousand documents. It is partitioned by document rather than by term, so common terms do not become
hot keys. Queries are broadcast in size-bounded batches, and each batch scans the index twice:

1. Weighted sums of bit slices give an upper bound on every document's score. For each query, the
   documents with the highest bounds are scored from their texts, and the k-th best score becomes
   the pruning threshold (*floor*).
2. Every document whose bound reaches the threshold is scored. No other can be in the top k.

Scores are integers. With N documents that have terms, L terms in total and n terms in a document:

    w = floor(1000 ln((2N + 2) / (2 df + 1)))
    m = 100 - b_percent + (b_percent n N) div L
    score = sum over the query's distinct terms of w * (10^9 tf div (1000 tf + k1_tenths m))
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, collect_set, desc, expr

from starlode.llm.arrays import (
    split_by_weight,
    find,
    list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    segment_sums,
)
from starlode.llm.corpus import DOC_KEY, NULL_ID_SENTINEL, keyed
from starlode.llm.sieve import apply_bloom_filter
from starlode.llm.signatures import TIERS, Signatures, compute_probe_hashes
from starlode.llm.tasks import map_in_chunks
from starlode.llm.words import Words
from starlode.operators.ranking import top_per_key
from starlode.operators.skew import skew_join
from starlode.scratch import materialize, materialize_with_metrics, release

_SEGMENT_BYTES = 4 << 20
_SEGMENT_DOCUMENTS = 4096

# Small enough that summed weights fit in 32 bits and the match masks take only a few megabytes.
_TERMS_PER_BATCH = 256
_LOOKUPS_PER_BATCH = 1 << 20
_SEEDS_PER_RESULT = 4

_SIGNATURE_METADATA_SCHEMA = (
    "docs array<long>, variants array<int>, lengths array<long>, sizes array<long>"
)
_SEGMENTS_SCHEMA = f"{_SIGNATURE_METADATA_SCHEMA}, slices array<binary>, terms array<long>, n_holders array<long>"
_BOUNDS_SCHEMA = "query int, doc long, variant int, bound long"
_SCORES_SCHEMA = "query int, item_id long, doc long, doc_id long, score long"
_RESULTS_SCHEMA = "item_id long, rank int, doc_id long, score long"

# Maps a query index, a segment's document ids and their score bounds to indices in that segment.
_CandidateSelector = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Bm25Settings:
    """BM25 parameters for term frequency saturation (k1) and document length normalization (b)."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must be 0 to 100"
            )


@dataclass(frozen=True)
class SearchIndex:
    """A reusable search index of materialized ``segments`` over the ``texts`` of a corpus.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, and is
    identified by its 64-bit hash. A null or empty text has no terms and never matches. Duplicate
    rows are counted separately. Texts are never split, so memory usage is proportional to text
    length.
    """

    texts: DataFrame
    segments: DataFrame
    n_documents: int
    n_terms: int

    @classmethod
    def build(cls, docs: DataFrame) -> "SearchIndex":
        """Build all signatures in one pass without a shuffle. Searches read ``docs`` again."""
        texts_df = keyed(docs).withColumn("doc_id", col("doc_id").cast("long"))
        segments_df, metrics = materialize_with_metrics(
            map_in_chunks(
                texts_df.drop("doc_id"),
                _build_index_segments,
                _SEGMENTS_SCHEMA,
                piece_bytes=_SEGMENT_BYTES,
            ),
            n_documents="coalesce(sum(size(docs)), 0)",
            n_terms="coalesce(sum(reduce(lengths, 0L, (total, n) -> total + n)), 0)",
        )
        return cls(texts_df, segments_df, **metrics)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        bm25: Bm25Settings = Bm25Settings(),
        batch_terms: int = 1 << 18,
    ) -> DataFrame:
        """Return the top ``k`` documents for each query as ``item_id, rank, doc_id, score``.

        ``queries`` has the columns ``item_id, text``. Rows with the same ``item_id``, including
        null, are combined into one query with the union of their terms. Ranks start at 1, and ties
        are broken by ascending id, nulls last. Only positive scores are returned, so a query with
        no indexed terms produces no rows, as does an empty table. ``batch_terms`` is the
        approximate number of terms per query batch and does not affect the result.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, got {k}")
        spark = self.segments.sparkSession
        weighted_df = self._weighted(queries)
        results = []
        for rows in _batch_queries(weighted_df.toLocalIterator(), batch_terms):
            batch = spark.sparkContext.broadcast(QueryBatch(rows, bm25, self))
            results.append(self._best(batch, k))
            batch.unpersist()
        release(weighted_df)
        return (
            reduce(DataFrame.union, results)
            if results
            else spark.createDataFrame([], _RESULTS_SCHEMA)
        )

    def _weighted(self, queries: DataFrame) -> DataFrame:
        """Materialize ``item_id, terms, weights``, dropping terms without a positive IDF weight."""
        texts_df = queries.selectExpr(
            "bigint(item_id) AS item_id", "coalesce(text, '') AS text"
        )
        query_terms_df = materialize(
            map_in_chunks(
                texts_df, _extract_query_terms, "item_id long, term long"
            ).distinct()
        )
        doc_freqs_df = self.segments.selectExpr(
            "inline(arrays_zip(terms, n_holders)) AS (term, n)"
        )
        idf_ratio = f"{2 * self.n_documents + 2}D / (2 * sum(n) + 1)"
        weight_col = expr(f"floor(1000 * ln({idf_ratio})) AS weight")
        idf_df = materialize(
            apply_bloom_filter(doc_freqs_df, query_terms_df, "term")
            .groupBy("term")
            .agg(weight_col)
        )
        weighted_df = materialize(
            skew_join(query_terms_df, idf_df.where("weight > 0"), "term")
            .groupBy("item_id")
            .agg(expr("collect_list(struct(term, weight)) AS entries"))
            .selectExpr("item_id", "entries.term AS terms", "entries.weight AS weights")
        )
        release(query_terms_df, idf_df)
        return weighted_df

    def _best(self, batch: Broadcast["QueryBatch"], k: int) -> DataFrame:
        signatures_df = self.segments.drop("terms", "n_holders")
        n_seeds = _SEEDS_PER_RESULT * k
        segment_seeds_df = signatures_df.mapInArrow(
            partial(_scan, batch, partial(_select_top_candidates, n_seeds)),
            _BOUNDS_SCHEMA,
        )
        seeds_df = top_per_key(
            segment_seeds_df, ["query"], [desc("bound"), "doc"], n_seeds
        )
        provisional_df = self._rescored(seeds_df, batch, k)
        floors = np.tile(np.array([1, NULL_ID_SENTINEL]), (len(batch.value), 1))
        for query, *floor in provisional_df.where(f"rank = {k}")[
            "query", "score", "doc"
        ].collect():
            floors[query] = floor
        release(provisional_df)
        candidates_df = signatures_df.mapInArrow(
            partial(_scan, batch, partial(_select_competitive_candidates, floors)),
            _BOUNDS_SCHEMA,
        )
        return self._rescored(candidates_df, batch, k).select(
            "item_id", "rank", "doc_id", "score"
        )

    def _rescored(
        self, candidates_df: DataFrame, batch: Broadcast["QueryBatch"], k: int
    ) -> DataFrame:
        """Score the candidates from their texts and materialize the top ``k`` for each query."""
        doc_queries_df = materialize(
            candidates_df.groupBy(*DOC_KEY).agg(collect_set("query").alias("queries"))
        )
        candidate_texts_df = skew_join(
            apply_bloom_filter(self.texts, doc_queries_df, "doc"),
            doc_queries_df,
            DOC_KEY,
        )
        scores_df = map_in_chunks(
            candidate_texts_df, lambda piece: batch.value.scores(piece), _SCORES_SCHEMA
        )
        order_by = [desc("score"), "doc"]
        top_k_df = materialize(
            top_per_key(scores_df.where("score > 0"), ["query"], order_by, k, "rank")
        )
        release(doc_queries_df)
        return top_k_df


@dataclass(frozen=True)
class Postings:
    """A sparse document-term matrix. ``cells`` holds the sorted flat indices of (text, term) pairs."""

    vocabulary: np.ndarray
    cells: np.ndarray
    frequencies: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Postings":
        words = Words.search_terms_of(texts)
        term_indices, vocabulary = pd.factorize(words.hashes())
        cells = lengths_to_parent_indices(words.counts) * len(vocabulary) + term_indices
        return cls(
            vocabulary.view(np.int64),
            *np.unique(cells, return_counts=True),
            words.counts,
        )

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and vocabulary index of each cell."""
        return np.divmod(self.cells, max(len(self.vocabulary), 1))

    def frequency(self, text_indices: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Return the term frequency of each (text, term) pair, or 0 if the term is absent."""
        term_indices = pd.Index(self.vocabulary).get_indexer(terms)
        cell_indices = find(
            self.cells,
            np.where(
                term_indices < 0, -1, text_indices * len(self.vocabulary) + term_indices
            ),
        )
        return np.append(self.frequencies, 0)[cell_indices]


class QueryBatch:
    """A batch of queries, indexed from 0, with their terms and weights stored in flat arrays."""

    def __init__(self, rows: list[Row], bm25: Bm25Settings, index: SearchIndex):
        self._item_ids = pa.array([row.item_id for row in rows], pa.int64())
        self._terms = np.concatenate([row.terms for row in rows], dtype=np.int64)
        self._weights = np.concatenate([row.weights for row in rows]).astype(np.int32)
        self._offsets = lengths_to_offsets(np.array([len(row.terms) for row in rows]))
        self._bm25 = bm25
        self._n_documents = index.n_documents
        self._n_terms = index.n_terms

    def __len__(self) -> int:
        return len(self._item_ids)

    def bounds(self, segment: pa.StructScalar) -> Iterator[np.ndarray]:
        """Yield upper bounds on the scores of a segment's documents, one array per query."""
        signatures = Signatures.from_bytes(
            segment["slices"].as_py(), segment["sizes"].as_py()
        )
        lengths = segment["lengths"].values.to_numpy()
        max_frequencies = np.minimum(
            np.array([*TIERS[1:], NULL_ID_SENTINEL])[:, None] - 1, lengths
        )
        tier_gains = np.diff(
            self._saturated(max_frequencies, self._norms(lengths)), axis=0, prepend=0
        )
        for start, end in zip(self._offsets, self._offsets[1:]):
            weight_sums = np.zeros_like(tier_gains)
            for chunk_start in range(start, end, _TERMS_PER_BATCH):
                chunk = slice(chunk_start, min(chunk_start + _TERMS_PER_BATCH, end))
                weight_sums += signatures.weighted_sums(
                    self._probes[:, chunk], self._weights[chunk]
                )
            yield (weight_sums * tier_gains).sum(axis=0)

    def scores(self, candidates: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the exact score of each candidate document for each of its ``queries``."""
        postings = Postings.of(candidates["text"])
        norms = self._norms(postings.lengths)
        all_queries = candidates["queries"].flatten().to_numpy()
        all_text_indices = lengths_to_parent_indices(
            candidates["queries"].value_lengths().to_numpy()
        )
        all_term_counts = np.diff(self._offsets)[all_queries]
        for chunk in split_by_weight(all_term_counts, _LOOKUPS_PER_BATCH):
            queries = all_queries[chunk]
            text_indices = all_text_indices[chunk]
            term_counts = all_term_counts[chunk]
            term_indices = concat_ranges(self._offsets[queries], term_counts)
            lookup_texts = np.repeat(text_indices, term_counts)
            frequencies = postings.frequency(lookup_texts, self._terms[term_indices])
            term_scores = self._weights[term_indices] * self._saturated(
                frequencies, norms[lookup_texts]
            )
            yield pa.record_batch(
                {
                    "query": queries,
                    "item_id": self._item_ids.take(queries),
                    "doc": candidates["doc"].take(text_indices),
                    "doc_id": candidates["doc_id"].take(text_indices),
                    "score": segment_sums(term_scores, term_counts),
                }
            )

    @cached_property
    def _probes(self) -> np.ndarray:
        return compute_probe_hashes(self._terms)

    def _norms(self, lengths: np.ndarray) -> np.ndarray:
        b = self._bm25.b_percent
        relative_lengths = [
            b * n * self._n_documents // self._n_terms for n in lengths.tolist()
        ]
        return 100 - b + np.array(relative_lengths, np.int64)

    def _saturated(self, frequencies: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated TF factor for a term's weight, which is non-decreasing in frequency."""
        denominator = 1000 * frequencies + self._bm25.k1_tenths * norms
        return 10**9 * frequencies // np.maximum(denominator, 1)


def _build_index_segments(piece: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield one index row per segment, including the document frequencies used for IDF weights."""
    for start in range(0, len(piece), _SEGMENT_DOCUMENTS):
        batch = piece[start : start + _SEGMENT_DOCUMENTS]
        postings = Postings.of(batch["text"])
        text_indices, term_indices = postings.pairs()
        if not len(text_indices):
            continue
        signatures, doc_order = Signatures.of(
            text_indices, postings.vocabulary[term_indices], postings.frequencies
        )
        columns = {
            "docs": batch["doc"].take(doc_order),
            "variants": batch["variant"].take(doc_order),
            "lengths": postings.lengths[doc_order],
            "sizes": pa.array(signatures.sizes, pa.int64()),
            "slices": pa.array(signatures.to_bytes(), pa.binary()),
            "terms": postings.vocabulary,
            "n_holders": np.bincount(term_indices),
        }
        yield pa.record_batch(
            {
                name: list_array(values, [len(values)])
                for name, values in columns.items()
            }
        )


def _extract_query_terms(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    postings = Postings.of(batch["text"])
    text_indices, term_indices = postings.pairs()
    columns = {
        "item_id": batch["item_id"].take(text_indices),
        "term": postings.vocabulary[term_indices],
    }
    yield pa.record_batch(columns)


def _batch_queries(queries: Iterable[Row], batch_terms: int) -> Iterator[list[Row]]:
    """Group queries into batches, flushing each batch once it has at least ``batch_terms`` terms."""
    batch, remaining_terms = [], batch_terms
    for query in queries:
        batch.append(query)
        remaining_terms -= len(query.terms)
        if remaining_terms <= 0:
            yield batch
            batch, remaining_terms = [], batch_terms
    if batch:
        yield batch


def _select_top_candidates(
    count: int, query: int, docs: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the indices of the ``count`` documents with the highest positive bounds."""
    min_bound = np.partition(bounds, -count)[-count] if len(bounds) > count else 0
    candidates = np.flatnonzero(bounds >= max(min_bound, 1))
    return candidates[np.lexsort([docs[candidates], -bounds[candidates]])[:count]]


def _select_competitive_candidates(
    floors: np.ndarray, query: int, docs: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the indices of documents that could rank at or above the query's (score, id) threshold."""
    floor_score, floor_doc = floors[query]
    return np.flatnonzero(bounds >= floor_score + (docs > floor_doc))


def _scan(
    batch: Broadcast[QueryBatch],
    choose: _CandidateSelector,
    rows: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield ``query, doc, variant, bound`` for the candidates ``choose`` selects per segment and query."""
    queries = batch.value
    for segment in chain.from_iterable(
        record_batch.to_struct_array() for record_batch in rows
    ):
        docs, variants = (
            segment[name].values.to_numpy() for name in ("docs", "variants")
        )
        buffer, n_buffered = [], 0
        for query, bounds in enumerate(queries.bounds(segment)):
            selected = choose(query, docs, bounds)
            buffer.append(
                (
                    np.full(len(selected), query, np.int32),
                    docs[selected],
                    variants[selected],
                    bounds[selected],
                )
            )
            n_buffered += len(selected)
            if n_buffered > _LOOKUPS_PER_BATCH or query == len(queries) - 1:
                yield pa.record_batch(
                    [*map(np.concatenate, zip(*buffer))], ["query", *DOC_KEY, "bound"]
                )
                buffer, n_buffered = [], 0
