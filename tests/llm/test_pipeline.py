"""Test the named queries and the pipeline on a synthetic corpus with known cases for each stage."""

import hashlib
import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starlode.llm import queries
from starlode.llm.corpus import load
from starlode.scratch import materialize
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_corrupted_text,
    generate_prose,
    words,
)

LOW_QUALITY_DOC_IDS = range(60, 92)
COPY, REWRAPPED, LEAK, QUOTING, NO_TEXT = range(100, 105)


def is_held_out(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds == 0


def write_corpus(corpus_dir, flip_held_out=False):
    rng = random.Random(23)
    texts = {i: generate_prose(rng, 150) for i in range(60)} | {
        i: generate_corrupted_text(rng, i) for i in LOW_QUALITY_DOC_IDS
    }
    benchmark_text = " ".join(words(rng, 30))
    texts |= {
        COPY: texts[0],
        REWRAPPED: texts[1].replace("\n", " "),
        LEAK: f"{generate_prose(rng, 100)} {benchmark_text}",
        QUOTING: texts[2].split("\n")[0] + "\n" + generate_prose(rng, 100),
        NO_TEXT: None,
    }
    low_quality_flags = [
        int((i in LOW_QUALITY_DOC_IDS) != (flip_held_out and is_held_out(i, 5)))
        for i in texts
    ]
    tables = {
        "documents": {
            "doc_id": list(texts),
            "text": list(texts.values()),
            "lang": ["xx"] * len(texts),
            "source": ["made up"] * len(texts),
            "n_chars": [text and len(text) for text in texts.values()],
        },
        "labels": {
            "doc_id": list(texts),
            "quality": pa.array([1 - flag for flag in low_quality_flags], pa.int32()),
            "toxic": pa.array(low_quality_flags, pa.int32()),
        },
        "benchmark": {"item_id": [0], "text": [benchmark_text]},
        "pages": {
            "page_id": [0],
            "url": ["http://h.test/"],
            "html": ["<nav>x</nav><p>é😀"],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir), texts


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("corpus"))


def test_each_stage_removes_expected_documents(spark, corpus):
    corpus_dir, texts = corpus
    docs_df, remaining_ids = documents(spark, list(texts.items())), set(texts)
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [LOW_QUALITY_DOC_IDS, [COPY], [REWRAPPED], [LEAK]]
    ):
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        remaining_ids -= set(removed_ids)
        assert docs_df.dtypes == load(spark, corpus_dir, "documents").dtypes
        assert sorted(row.doc_id for row in docs_df.collect()) == sorted(remaining_ids)
    actual = collect_by_doc_id(docs_df)
    assert actual.pop(QUOTING).text == texts[QUOTING].split("\n", 1)[1]
    assert all(row.text == (texts[doc_id] or "") for doc_id, row in actual.items())
    assert all(row.n_chars == len(row.text) for row in docs_df.collect())

    encoded = collect_by_doc_id(corpus_pipeline.run(spark, corpus_dir))
    assert set(encoded) == remaining_ids
    assert all(
        row.n_tokens == len(row.ids) == len(row.decoded.split())
        for row in encoded.values()
    )


def test_stages_handle_duplicate_rows_ties_and_long_text(spark, corpus):
    corpus_dir, texts = corpus
    long_text = generate_prose(random.Random(24), 30_000)
    docs_df = documents(
        spark,
        [(7, texts[5]), (7, texts[5]), (8, texts[5]), (None, long_text), (9, None)],
    )
    expected = [[7, 7, 8, 9, None], [7, 7, 9, None], *[[7, 9, None]] * 3]
    for (_, stage), ids in zip(corpus_pipeline.STAGES, expected, strict=True):
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert (
            sorted((row.doc_id for row in docs_df.select("doc_id").collect()), key=str)
            == ids
        )
    assert collect_by_doc_id(docs_df)[None].n_tokens > 30_000


def test_stages_handle_empty_input(spark, corpus):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), corpus[0]).count() == 0


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_affect_scores(spark, corpus, tmp_path, query):
    scores = collect_by_doc_id(query(spark, corpus[0]))
    assert scores == collect_by_doc_id(
        query(spark, write_corpus(tmp_path, flip_held_out=True)[0])
    )
    assert all(row.held_out == is_held_out(doc_id, 5) for doc_id, row in scores.items())


def test_queries_return_expected_digests_and_counts(spark, corpus):
    corpus_dir, texts = corpus
    empty_digest = hashlib.sha256().hexdigest()
    n_bytes = len(texts[0].encode())
    passages = collect_by_doc_id(queries.repeated_passages(spark, corpus_dir))
    assert passages[0] == (
        0,
        n_bytes,
        0,
        0,
        hashlib.sha256(texts[0].encode()).hexdigest(),
    )
    assert passages[COPY] == (COPY, n_bytes, n_bytes, 1, empty_digest)
    assert (0, 0, n_bytes, 2, 2) in queries.repeat_groups(spark, corpus_dir).collect()
    assert collect_by_doc_id(queries.token_digests(spark, corpus_dir))[NO_TEXT] == (
        NO_TEXT,
        0,
        empty_digest,
        empty_digest,
    )
    assert queries.main_text(spark, corpus_dir).collect() == [
        (0, "http://h.test/", "é😀", 2)
    ]

    scored_rows = queries.language_model_scores(spark, corpus_dir).collect()
    assert all(row.held_out == is_held_out(row.doc_id, 10) for row in scored_rows)
    n_train_tokens = sum(row.n_tokens for row in scored_rows if not row.held_out)
    assert {row.train_tokens for row in scored_rows} == {n_train_tokens}
