"""Test BM25 search against brute-force scoring of every query-document pair."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from starlode.llm.queries import benchmark_search
from starlode.llm.queries_sql import BENCHMARK_SEARCH
from starlode.llm.search import Bm25Settings, SearchIndex
from starlode.llm.signatures import TIERS, Signatures, compute_probe_hashes
from tests.helpers import sort_rows, collect_sorted, read_non_null_rows, table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    assign_doc_ids,
    generate_prose,
)
from tests.plan_audit import run_with_plan_audit, watching_writes
from tests.sql_check import assert_same_table

QUERY_SCHEMA = "item_id bigint, text string"


def terms(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def reference_bm25_top_k(docs, queries, k=10, k1=8, b=90):
    doc_term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    n_terms = sum(tf.total() for _, tf in doc_term_freqs)
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)
    terms_by_query, top_k_rows = defaultdict(set), []
    for item_id, text in queries:
        terms_by_query[item_id].update(terms(text))

    def score_term(term, tf):
        idf = math.floor(
            1000 * math.log((2 * len(doc_term_freqs) + 2) / (2 * doc_freqs[term] + 1))
        )
        length_norm = 100 - b + b * tf.total() * len(doc_term_freqs) // n_terms
        return idf * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))

    for item_id, query_terms in terms_by_query.items():
        scores = [
            (doc_id, sum(score_term(term, tf) for term in query_terms & tf.keys()))
            for doc_id, tf in doc_term_freqs
        ]
        scores.sort(key=lambda row: (-row[1], row[0] is None, row[0] or 0))
        top_k_rows += [
            (item_id, rank, *row)
            for rank, row in enumerate(scores[:k], 1)
            if row[1] > 0
        ]
    return sort_rows(top_k_rows)


def test_signatures_have_no_false_negatives_and_few_false_positives():
    rng = np.random.default_rng(41)
    hashes = rng.integers(-(2**63), 2**63, 600)
    density = rng.choice([0, 0.002, 0.05, 0.6], (100, 1))
    counts = rng.geometric(0.2, (100, 600)) * (rng.random((100, 600)) < density)
    doc_indices, term_indices = np.nonzero(counts)
    original, order = Signatures.of(
        doc_indices, hashes[term_indices], counts[doc_indices, term_indices]
    )
    signatures = Signatures.from_bytes(original.to_bytes(), original.sizes)
    assert sorted(order) == sorted(set(doc_indices)) and len(signatures.sizes) > 2

    unit_weight = np.ones(1, np.int32)
    actual = np.array(
        [
            signatures.weighted_sums(compute_probe_hashes(term[None]), unit_weight)
            for term in hashes
        ]
    )
    expected = counts[order].T[:, None] >= np.array(TIERS)[:, None]
    assert (actual >= expected).all()
    assert actual[~expected].mean() < 0.001


def test_rankings_match_brute_force_reference(any_session):
    rng = random.Random(42)
    texts = [generate_prose(rng, rng.choice([3, 20, 150, 900])) for _ in range(150)]
    texts += [texts[0]] * 80 + [
        generate_prose(rng, 30_000),
        "ka " * 5000,
        "x_y-Z9 É é",
        *EDGE_CASE_TEXTS,
    ]
    docs = assign_doc_ids(texts)
    docs += [
        docs[0],
        (None, texts[1]),
        (None, texts[1]),
        (docs[1][0], "two words again"),
    ]
    query_texts = [
        *texts[:4],
        *(generate_prose(rng, n) for n in (1, 2, 5, 30, 700)),
        *EDGE_CASE_TEXTS,
    ]
    queries = [
        *enumerate([*query_texts, "unheard", "the", "z9 É"]),
        (0, "one"),
        (None, "ka lo"),
    ]

    index = SearchIndex.build(documents(any_session, docs))
    queries_df = table(any_session, QUERY_SCHEMA, queries).selectExpr(
        "*", "1 AS term", "2 AS query"
    )
    assert collect_sorted(
        run_with_plan_audit(index.search, queries_df)
    ) == reference_bm25_top_k(docs, queries)


def test_batched_search_with_custom_settings(spark):
    rng = random.Random(43)
    docs = assign_doc_ids(generate_prose(rng, rng.randint(1, 4)) for _ in range(14_000))
    queries = list(enumerate(generate_prose(rng, 6) for _ in range(6)))
    index = SearchIndex.build(documents(spark, docs))
    result_df = index.search(
        table(spark, QUERY_SCHEMA, queries), 3, Bm25Settings(12, 100), batch_terms=20
    )
    assert collect_sorted(result_df) == reference_bm25_top_k(docs, queries, 3, 12, 100)
    assert index.search(table(spark, QUERY_SCHEMA, [])).count() == 0
    with pytest.raises(ValueError, match="at least 1"):
        index.search(table(spark, QUERY_SCHEMA, queries), k=0)


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "?!")]])
def test_corpus_without_terms_returns_no_results(spark, docs):
    result_df = SearchIndex.build(documents(spark, docs)).search(
        table(spark, QUERY_SCHEMA, [(1, "one")])
    )
    assert (
        result_df.columns == ["item_id", "rank", "doc_id", "score"]
        and result_df.count() == 0
    )


def test_stored_corpus_search_matches_sql_and_rescores_few_documents(spark, data_dir):
    rescored_counts = []

    def record_pair_count(df, path):
        if "queries" in df.columns:
            rescored_counts.append(
                len(pq.read_table(path)["queries"].combine_chunks().flatten())
            )

    with watching_writes(record_pair_count):
        actual = benchmark_search(spark, data_dir).toArrow()
    assert_same_table(actual, run_corpus_sql(BENCHMARK_SEARCH, data_dir))
    n_docs, n_items = (
        len(read_non_null_rows(data_dir, name, "text"))
        for name in ("documents", "benchmark")
    )
    assert len(actual) <= rescored_counts[-1] < n_docs * n_items / 20
