"""Convert a raw corpus to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last return exactly the
columns of ``documents``. Empty input produces empty output, and null text is treated as empty.
Documents are never truncated or split, so task memory grows with document length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from starlode.llm.corpus import load
from starlode.llm.decontamination import decontaminate
from starlode.llm.line_dedup import drop_duplicate_lines
from starlode.llm.near_duplicates import drop_near_duplicates
from starlode.llm.queries import MIN_QUALITY, quality_model, load_word_codec
from starlode.scratch import materialize, release

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality classifier score is below ``MIN_QUALITY``.

    Rows are scored independently, so duplicate rows are all kept or all dropped. All labelled
    examples tied at the nearest-neighbour cutoff are included in the vote.
    """
    return docs.select(*COLUMNS).where(
        quality_model(spark, sf_dir).score(spark) >= MIN_QUALITY
    )


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first occurrence of near-identical lines, and drop documents this leaves empty.

    Occurrences are ordered by document id, then line position. Duplicate rows keep the same lines.
    """
    deduplicated = drop_duplicate_lines(docs.select(*COLUMNS))
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles are at least 80% similar.

    Each group keeps the row with the smallest id. Duplicate rows are reduced to one, even if they
    contain no words.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain half of a benchmark item, or 13 consecutive words of one.

    Duplicate rows are all kept or all dropped. Among matches of equal length, the earliest is
    selected first.
    """
    return decontaminate(docs.select(*COLUMNS), load(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return ``doc_id, ids, decoded, n_tokens``."""
    encoded = load_word_codec(spark).encode(docs, with_decoded=True)
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_duplicate_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_input = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(stage_input)
    return docs
