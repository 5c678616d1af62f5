"""Removes near-duplicate lines across the corpus, using only DataFrame functions.

Exact duplicates are merged first, so even a line that occurs in a third of all documents becomes
one row. Each distinct line gets a MinHash signature over its character shingles, and
:mod:`starlode.llm.linking` verifies and clusters the lines that share a band. The first line of
each component is kept, ordered by document id (nulls last) and then by line number.
"""

import random
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    encode,
    explode,
    expr,
    first,
    flatten,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from starlode.llm.corpus import DOC_KEY, keyed, doc_join_condition
from starlode.llm.linking import find_similarity_components
from starlode.llm.sieve import apply_bloom_filter
from starlode.operators.skew import KeyStats
from starlode.scratch import materialize, materialize_with_cleanup

_POSITION_COLUMNS = (*DOC_KEY, "line_no")
_LINE_COLUMNS = ("digest", "checksum", *_POSITION_COLUMNS)
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"

# Each row holds many shingle hashes to amortize the cost of updating the minima.
_HASH_COLUMNS = tuple(f"hash{i}" for i in range(48))


@dataclass(frozen=True)
class LineDedupSettings:
    """Lines match if their ``width``-character shingles have Jaccard similarity >= ``percent``.

    A line shorter than ``width`` is a single shingle. Shingles are compared by 64-bit hash. The
    default bands find a pair at exactly 80% similarity with probability 99.8%, or 97% if it has
    only five shingles.
    """

    width: int = 10
    percent: int = 80
    n_bands: int = 12
    band_size: int = 4


def dedup_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Return ``doc_id, text, n_lines, n_removed`` for every row, with duplicate lines removed.

    Lines are split on line feeds. Blank lines are neither counted nor removed, so an empty text
    stays empty; a null text becomes empty. Duplicate rows get the same result, and empty input
    gives empty output. Lines are never truncated, so memory use grows with line length.
    """
    return _with_kept_lines(docs, settings).select(
        "row.doc_id", "text", "n_lines", "n_removed"
    )


def drop_duplicate_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Remove duplicate lines from ``docs`` and drop documents that lose all their non-blank lines."""
    rows = _with_kept_lines(docs, settings).where("n_removed < n_lines OR n_lines = 0")
    return rows.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


def _with_kept_lines(docs: DataFrame, settings: LineDedupSettings) -> DataFrame:
    kept_lines = materialize_with_cleanup(
        docs.sparkSession, partial(_select_kept_lines, keyed(docs), settings)
    )
    lines = split(coalesce(docs["text"], lit("")), "\n")
    blank_line_nos = array_compact(
        transform("lines", lambda x, i: when(~_has_word(x), i))
    )
    output_line_nos = sort_array(concat("blanks", "kept"))
    return (
        docs.join(kept_lines, doc_join_condition(docs, kept_lines), "left")
        .select(
            struct(docs["*"]).alias("row"),
            lines.alias("lines"),
            coalesce(kept_lines["line_nos"], array()).alias("kept"),
        )
        .withColumn("blanks", blank_line_nos)
        .select(
            "row",
            array_join(
                transform(output_line_nos, lambda i: col("lines")[i]), "\n"
            ).alias("text"),
            expr("bigint(size(lines) - size(blanks)) AS n_lines"),
            expr("bigint(size(lines) - size(blanks) - size(kept)) AS n_removed"),
        )
    )


def _has_word(line: Column) -> Column:
    """Check that a line is not blank. The first byte usually decides, which avoids decoding it."""
    return (line >= "!") | line.rlike(_NON_WHITESPACE_PATTERN)


def _select_kept_lines(texts: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return ``doc, variant, line_nos`` for the lines that come first in their component."""
    lines = materialize(_distinct_lines(texts, settings))
    positions = lines.select("node", *_POSITION_COLUMNS)

    def fetch_lines(nodes: DataFrame) -> DataFrame:
        requested = materialize(
            apply_bloom_filter(positions, nodes, "node")
            .join(nodes, "node", "left_semi")
            .groupBy(*DOC_KEY)
            .agg(expr("collect_list(struct(node, line_no)) AS wanted"))
        )
        lookup_expr = "transform(wanted, w -> struct(w.node, lines[w.line_no]))"
        return (
            apply_bloom_filter(texts, requested, "doc")
            .join(requested, list(DOC_KEY))
            .selectExpr("wanted", r"explode(array(split(text, '\n'))) AS lines")
            .selectExpr(f"inline({lookup_expr}) AS (node, content)")
            .distinct()
        )

    to_shingles = partial(_shingle_hashes, width=settings.width)
    components = find_similarity_components(
        lines.drop(*_POSITION_COLUMNS), fetch_lines, settings.percent, to_shingles
    )
    matched = materialize(
        apply_bloom_filter(positions, components, "node").join(components, "node")
    )
    component_stats = KeyStats.of(
        matched,
        "component",
        first=f"min_by(node, struct({', '.join(_POSITION_COLUMNS)}))",
    )
    duplicates = component_stats.attach(matched, "first").where("node != first")
    return _group_lines_by_document(positions, duplicates)


def _group_lines_by_document(positions: DataFrame, removed: DataFrame) -> DataFrame:
    """Return ``doc, variant, line_nos`` for the distinct ``positions`` minus the ``removed`` subset.

    Line numbers are aggregated into 64-bit bitmaps, which is far cheaper than collecting lists. A
    removed line appears twice in the union, so the XOR clears its bit.
    """
    bitmaps = (
        positions.select(*_POSITION_COLUMNS)
        .unionByName(removed.select(*_POSITION_COLUMNS))
        .groupBy(*DOC_KEY, expr("line_no & -64 AS start"))
        .agg(
            expr("bit_xor(1L << (line_no & 63)) AS bits"),
            F.max("line_no").alias("stop"),
        )
    )
    line_nos_expr = "filter(sequence(start, stop), at -> bit_get(bits, at - start) = 1)"
    decoded = bitmaps.selectExpr(*DOC_KEY, f"{line_nos_expr} AS line_nos")
    return decoded.groupBy(*DOC_KEY).agg(
        flatten(collect_list("line_nos")).alias("line_nos")
    )


def _distinct_lines(texts: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return ``node, doc, variant, line_no, buckets`` for each non-blank line's first occurrence."""
    unique_lines = (
        texts.selectExpr(*DOC_KEY, r"posexplode(split(text, '\n')) AS (line_no, line)")
        .where(_has_word(col("line")))
        .groupBy(xxhash64("line").alias("digest"), crc32("line").alias("checksum"))
        .agg(
            F.min(struct(*_POSITION_COLUMNS)).alias("place"),
            first("line").alias("line"),
        )
        .select("digest", "checksum", "place.*", "line")
    )
    bucketed = _assign_lsh_buckets(_hash_lines(unique_lines, settings.width), settings)
    return bucketed.select(
        monotonically_increasing_id().alias("node"), *_POSITION_COLUMNS, "buckets"
    )


def _hash_lines(lines: DataFrame, width: int) -> DataFrame:
    """Hash all shingles of each line. A line's last row is padded with that row's first hash."""
    # UTF-16 lets us slice shingles by byte offset without scanning from the start of the line. The
    # rare surrogate pair only shortens shingles here; verification counts it as one character.
    shingle_bytes = 2 * width
    stride = 2 * len(_HASH_COLUMNS)
    last_start = f"greatest(length(wide) - {shingle_bytes - 1}, 1)"
    chunks = (
        lines.withColumn("wide", encode("line", "UTF-16LE"))
        .selectExpr("*", f"explode(sequence(1, {last_start}, {stride})) AS start")
        .selectExpr(
            *_LINE_COLUMNS,
            f"substring(wide, start, {stride + shingle_bytes - 2}) AS piece",
        )
    )
    starts = (
        f"if(length(piece) < {offset + shingle_bytes}, 1, {offset + 1})"
        for offset in range(0, stride, 2)
    )
    hashes = (
        f"xxhash64(substring(piece, {start}, {shingle_bytes}))" for start in starts
    )
    return chunks.selectExpr(*_LINE_COLUMNS, *hashes).toDF(
        *_LINE_COLUMNS, *_HASH_COLUMNS
    )


def _assign_lsh_buckets(hashed: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Compute each line's LSH ``buckets``. Rows stay partitioned by digest, so there is no shuffle.

    Each row of a band applies a different bit rotation to the hashes, so different bits determine
    their order. The bands then XOR them with evenly spaced masks, so they select different
    shingles. Rotations are rows rather than columns, which keeps the generated code small enough to
    run fast.
    """
    rotations = [64 * row // settings.band_size for row in range(settings.band_size)]
    with_rotations = hashed.withColumn("turn", explode(lit(rotations))).selectExpr(
        "*", "64 - turn AS back"
    )
    bands = range(settings.n_bands)
    rng = random.Random(0)

    def min_hash(band: int) -> Column:
        mask = (band * 2**64 + rng.getrandbits(64)) // settings.n_bands - 2**63
        permuted = (
            f"({name} << turn | {name} >>> back) ^ {mask}L" for name in _HASH_COLUMNS
        )
        return expr(f"min(least({', '.join(permuted)})) AS minimum{band}")

    min_hashes = with_rotations.groupBy(*_LINE_COLUMNS, "turn").agg(
        *map(min_hash, bands)
    )
    salted = (f"minimum{band} ^ turn ^ {rng.getrandbits(63)}L" for band in bands)
    buckets = (expr(f"bit_xor(xxhash64({value}))") for value in salted)
    return min_hashes.groupBy(*_LINE_COLUMNS).agg(array(*buckets).alias("buckets"))


def _shingle_hashes(line: Column, width: int) -> Column:
    """Return a line's shingle hashes, including duplicates, by slicing its UTF-32 encoding."""

    def hash_shingles(encoded: Column) -> Column:
        last_start = greatest(length(encoded) - 4 * width + 1, lit(1))
        starts = sequence(lit(1), last_start, lit(4))
        return transform(
            starts, lambda start: xxhash64(substring(encoded, start, 4 * width))
        )

    return transform(array(encode(line, "UTF-32")), hash_shingles)[0]
