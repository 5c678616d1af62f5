"""Queries that run each operator on a full table of a corpus directory with production settings."""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from starlode.llm.bpe import BpeCodec
from starlode.llm.corpus import DOC_KEY, fit_on_sample, held_out, load
from starlode.llm.decontamination import detect_contamination
from starlode.llm.katz import KatzModel
from starlode.llm.line_dedup import dedup_lines
from starlode.llm.near_duplicates import NearDedupSettings, find_near_duplicate_groups
from starlode.llm.quality_classifier import QualityClassifier
from starlode.llm.quality_rules import apply_rules, fit_language_profiles
from starlode.llm.repeats import Repeats
from starlode.llm.search import SearchIndex
from starlode.llm.style_tree import extract_main_text
from starlode.llm.token_counts import TokenCounter
from starlode.llm.toxicity import ToxicityModel
from starlode.llm.vector_codes import ProductQuantizer, with_group_errors
from starlode.scratch import materialize_with_cleanup, release

VOCABULARY_FILE = "word_bpe_49k.json"
COUNTING_VOCABULARY_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
LABEL_FOLDS = 5
TEXT_FOLDS = 10


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    extracted = extract_main_text(load(spark, data_dir, "pages"))
    return extracted.selectExpr("*", "bigint(length(text)) AS n_chars")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents transitively at 85% similarity of three-word shingles."""
    settings = NearDedupSettings(width=3, percent=85)
    return find_near_duplicate_groups(
        load(spark, data_dir, "documents"), settings
    ).drop(*DOC_KEY)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the best-covered item."""
    return detect_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to each document, using language profiles fitted on the corpus."""
    docs = load(spark, data_dir, "documents")
    return apply_rules(docs, fit_language_profiles(docs))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics on removing every 100-byte window that also occurs earlier."""
    return (
        Repeats.of(load(spark, data_dir, "documents"))
        .remove_later()
        .selectExpr(
            "doc_id",
            "n_bytes",
            "n_bytes - length(kept) AS n_removed",
            "bigint(size(spans)) AS n_spans",
            "sha2(kept, 256) AS kept_sha256",
        )
    )


def repeat_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first position and occurrence counts of each maximal repeat of 100+ bytes."""
    occurrences = Repeats.of(load(spark, data_dir, "documents")).occurrences()
    by_repeat = occurrences.groupBy(
        "first_doc_id", "first_start", "length", "n_occurrences"
    )
    return by_repeat.agg(expr("count(DISTINCT struct(doc_id)) AS n_documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 20% of the labels."""
    model = fit_on_sample(
        ToxicityModel.fit, *load_training_tables(spark, data_dir, "toxic")
    )
    return _predict_labels(
        load(spark, data_dir, "documents"), model.score(spark), MIN_TOXICITY
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained on 90% of the corpus.

    ``base_score`` is the log probability under a smoothed unigram baseline.
    """

    def compute_scores() -> DataFrame:
        model = KatzModel.fit(load(spark, data_dir, "documents"), ~held_out(TEXT_FOLDS))
        return model.score().selectExpr(
            "doc_id",
            "NOT is_training AS held_out",
            "n_tokens",
            "n_known",
            f"{model.lexicon.unigrams.n_tokens}L AS train_tokens",
            "unigram_score AS base_score",
            "score",
        )

    return materialize_with_cleanup(spark, compute_scores)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the k-NN quality classifier, holding out 20% of the labels."""
    score = quality_model(spark, data_dir).score(spark)
    return _predict_labels(load(spark, data_dir, "documents"), score, MIN_QUALITY)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token IDs and decoded text."""
    encoded = load_word_codec(spark).encode(
        load(spark, data_dir, "documents"), with_decoded=True
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are near-duplicates of an earlier corpus line."""
    return dedup_lines(load(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding a 512-token context."""
    counter = TokenCounter(spark, tokenizer_path(COUNTING_VOCABULARY_FILE))
    counts = counter.count(load(spark, data_dir, "documents"))
    return counts.selectExpr("*", f"n_tokens > {CONTEXT_TOKENS} AS over_limit")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item, ranked by BM25."""
    index = SearchIndex.build(load(spark, data_dir, "documents"))
    top_matches = index.search(load(spark, data_dir, "benchmark"))
    release(index.segments)
    return top_matches


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to an 8-byte code, with per-vector and per-label quantization error."""
    embeddings = load(spark, data_dir, "embeddings")
    quantizer = ProductQuantizer.fit(embeddings)
    serialized_codebooks = ",".join(map(str, quantizer.codebooks.ravel().tolist()))
    return with_group_errors(
        quantizer.encode(embeddings, ["label"]), "label"
    ).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{hashlib.sha256(serialized_codebooks.encode()).hexdigest()}' AS codebooks_sha256",
    )


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``TOKENIZER_DIR``.

    The environment variable is treated as a local path on the submitting machine unless it is a URI.
    """
    if tokenizer_dir is None:
        env_dir = os.environ["TOKENIZER_DIR"]
        tokenizer_dir = (
            env_dir if "://" in env_dir else f"file://{os.path.abspath(env_dir)}"
        )
    return f"{tokenizer_dir}/{name}"


def load_word_codec(spark: SparkSession, tokenizer_dir: str | None = None) -> BpeCodec:
    """Load the production tokenizer."""
    return BpeCodec(spark, tokenizer_path(VOCABULARY_FILE, tokenizer_dir))


def quality_model(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit the production quality classifier on a corpus."""
    return fit_on_sample(
        QualityClassifier.fit, *load_training_tables(spark, data_dir, "quality")
    )


def load_training_tables(
    spark: SparkSession, data_dir: str, label_col: str
) -> tuple[DataFrame, DataFrame]:
    """Load the documents and one column of ``labels``, excluding the held-out fold's labels."""
    labels = load(spark, data_dir, "labels").where(~held_out(LABEL_FOLDS))
    return load(spark, data_dir, "documents"), labels.selectExpr(
        "doc_id", f"{label_col} AS label"
    )


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", held_out(LABEL_FOLDS).alias("held_out"), score.alias("score")
    )
    return scored.selectExpr("*", f"int(score >= {threshold}D) AS predicted")
