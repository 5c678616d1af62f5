"""Detect documents that contain a benchmark item, even if its passages are reordered.

Documents are joined to items on shared seeds (short token n-grams). For pairs whose seeds could
cover enough of the item, greedy string tiling finds the longest non-overlapping matches. A pair is
a leak if the tiles cover enough of the item or one tile is long enough. Tokens are lower-cased
words without punctuation.

Seeds are extracted from both sides on the executors and matched with a skew join that splits hot
keys. A size-bounded Bloom filter drops most unshared seeds before the join. Documents are scanned
once regardless of benchmark size, and their text is never shuffled, because every tile can be
reconstructed from shared seeds.

A phrase common to many items and many documents would cause a join explosion. To avoid this, each
item *defers* its most frequent seeds (flagged ``is_spared``), as long as they cannot amount to a
leak on their own. Deferred seeds are looked up only for documents that already match the item on
another seed.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, arrow_udf, expr, inline

from starlode.llm.arrays import hash_to_range, lengths_to_offsets, run_start_mask
from starlode.llm.corpus import DOC_KEY, keyed, doc_join_condition
from starlode.llm.tasks import map_in_chunks, make_text_udf
from starlode.llm.tiling import Tile, greedy_string_tiling
from starlode.llm.words import Words, window_hashes
from starlode.operators.skew import KeyStats, skew_join
from starlode.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_cleanup,
)

logger = logging.getLogger(__name__)

_ITEM_COLUMNS = ["item_id", "item", "n_tokens", "needed"]
_DOCUMENT_SCHEMA = "doc long, variant int, doc_id long"
_SEEDS_SCHEMA = "n_tokens long, seed long, tokens array<long>, starts array<long>"
_LEAKS_SCHEMA = (
    f"{_DOCUMENT_SCHEMA}, item_id long, coverage double, "
    "tiles array<struct<item_start: long, text_start: long, length: long>>"
)
_TILES_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in Tile._fields]))

# An undersized Bloom filter only lets more seeds into the join; results are unaffected.
_BLOOM_WORDS_PER_SEED = 16
_MAX_BLOOM_WORDS = 1 << 22
_MATCH_ALL_BLOOM_FILTER = ~np.zeros(1, np.uint64)

# Seeds in at most this many documents are cheaper to join on directly than to defer.
_FEW_DOCUMENTS_THRESHOLD = 8


@dataclass(frozen=True)
class TilingSettings:
    """Thresholds that decide whether a benchmark item has leaked.

    An item has leaked if tiles of at least ``min_match`` tokens cover ``min_coverage`` of it. They
    must also cover ``min_tokens`` tokens, or the whole item if it is shorter. A single tile of
    ``long_tile`` tokens is a leak regardless of coverage. Items shorter than ``min_match`` tokens
    can never match; see :func:`find_unmatchable_items`.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    min_tokens: int = 8
    long_tile: int = 13


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: TilingSettings = TilingSettings()
) -> DataFrame:
    """Return ``doc_id, item_id, coverage, tiles`` and the document key for every leaked item.

    ``benchmark`` must have the columns ``item_id, text``. Tiles hold token positions and are sorted
    longest first. Duplicate rows count once, and the result is empty if either input is. Texts are
    never split, so memory use grows with text length. Logs a warning with the number of items that
    are too short to match.
    """
    if n_unmatchable := find_unmatchable_items(benchmark, settings).count():
        logger.warning(
            "%d items have under %d tokens and cannot leak",
            n_unmatchable,
            settings.min_match,
        )

    def build_leaks() -> DataFrame:
        width = settings.min_match
        verify_batch = partial(_verify_leak_candidates, settings)
        candidates = (
            _find_shared_seeds(docs, benchmark, settings)
            .groupBy(*DOC_KEY, "doc_id", *_ITEM_COLUMNS)
            .agg(
                expr("sum(size(item_starts)) AS n_starts"),
                expr("collect_set(struct(tokens, item_starts, text_starts)) AS shared"),
            )
            .where(
                f"n_starts * {width} >= needed OR n_starts > {settings.long_tile - width}"
            )
        )
        return candidates.mapInArrow(
            lambda batches: map(verify_batch, batches), _LEAKS_SCHEMA
        )

    return materialize_with_cleanup(docs.sparkSession, build_leaks)


def find_unmatchable_items(
    benchmark: DataFrame, settings: TilingSettings = TilingSettings()
) -> DataFrame:
    """Return the ``benchmark`` rows under ``min_match`` tokens, including null and empty texts."""
    count_tokens = make_text_udf(
        benchmark.sparkSession,
        lambda texts: pa.array(Words.terms_of(texts).counts),
        "long",
    )
    return benchmark.where(count_tokens("text") < settings.min_match)


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: TilingSettings = TilingSettings()
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, coverage, item_id`` for every row of ``docs``.

    ``coverage`` and ``item_id`` describe the leaked item with the highest coverage, with ties
    broken by smallest id. They are 0 and null for a clean document.
    """
    leak_summary = (
        find_leaks(docs, benchmark, settings)
        .groupBy(*DOC_KEY)
        .agg(
            expr("count(DISTINCT struct(item_id)) AS n_items"),
            expr("max(coverage) AS coverage"),
            expr("min_by(item_id, struct(-coverage, item_id)) AS item_id"),
        )
    )
    return (
        keyed(docs)
        .drop("text")
        .join(leak_summary, list(DOC_KEY), "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "coalesce(coverage, 0) AS coverage",
            "item_id",
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, settings: TilingSettings = TilingSettings()
) -> DataFrame:
    """Drop the rows of ``docs`` that contain a leaked item, preserving all columns."""
    leaks = find_leaks(docs, benchmark, settings).select(*DOC_KEY)
    return docs.join(leaks, doc_join_condition(docs, leaks), "left_anti")


def _find_shared_seeds(
    docs: DataFrame, benchmark: DataFrame, settings: TilingSettings
) -> DataFrame:
    """Return one row per shared seed, for document-item pairs that share a non-deferred seed."""
    width = settings.min_match
    item_seeds, n_seeds = materialize_with_count(_build_item_seeds(benchmark, settings))
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds, n_seeds)
    )
    texts = keyed(docs).selectExpr(*DOC_KEY, "bigint(doc_id) AS doc_id", "text")
    extracted = map_in_chunks(
        texts,
        lambda batch: _extract_seeds(width, bloom_filter.value, batch),
        f"{_DOCUMENT_SCHEMA}, {_SEEDS_SCHEMA}",
    )
    text_seeds = materialize(
        extracted.selectExpr(*DOC_KEY, "doc_id", "seed", "starts AS text_starts")
    )
    bloom_filter.unpersist()

    seed_stats = KeyStats.of(text_seeds, "seed")
    seeds_expr = "sort_array(collect_list(struct(size, seed, tokens, item_starts)), false) AS seeds"
    seeds_by_item = (
        skew_join(item_seeds, seed_stats.table, "seed")
        .groupBy(*_ITEM_COLUMNS)
        .agg(expr(seeds_expr))
    )

    @arrow_udf("array<boolean>")
    def flag_deferred_seeds(seeds: pa.Array, needed: pa.Array) -> pa.Array:
        flags = map(
            partial(_spared, settings),
            (seed_list.as_py() for seed_list in seeds),
            needed.to_pylist(),
        )
        return pa.array(flags, pa.list_(pa.bool_()))

    flagged_seeds = materialize(
        seeds_by_item.withColumn("is_spared", flag_deferred_seeds("seeds", "needed"))
        .select(*_ITEM_COLUMNS, inline(arrays_zip("seeds", "is_spared")))
        .select(
            *_ITEM_COLUMNS,
            "seeds.seed",
            "seeds.tokens",
            "seeds.item_starts",
            "is_spared",
        )
    )
    direct_matches = materialize(
        seed_stats.join(text_seeds, flagged_seeds.where("NOT is_spared"))
    )
    candidate_pairs = materialize(direct_matches.select(*DOC_KEY, "item").distinct())
    deferred_lookups = skew_join(
        candidate_pairs, flagged_seeds.where("is_spared"), "item"
    )
    return direct_matches.unionByName(
        skew_join(text_seeds, materialize(deferred_lookups), [*DOC_KEY, "seed"])
    )


def _spared(settings: TilingSettings, seeds: list[dict], needed: int) -> list[bool]:
    """Flag which of an item's seeds, given most frequent first, can be deferred.

    Together, the deferred seeds must stay below both the coverage and the long-tile thresholds.
    """
    width = settings.min_match
    deferred_starts = set()
    covered = set()
    flags = []
    max_run_length = max(settings.long_tile, settings.min_tokens) - width

    def run_length(start: int) -> int:
        steps = range(1, max_run_length + 1)
        sides = (
            takewhile(deferred_starts.__contains__, (start + d * n for n in steps))
            for d in (-1, 1)
        )
        return 1 + sum(len(list(side)) for side in sides)

    for seed in seeds:
        seed_starts = seed["item_starts"]
        newly_covered = {
            start + offset for start in seed_starts for offset in range(width)
        } - covered
        deferred_starts.update(seed_starts)
        can_defer = (
            len(covered) + len(newly_covered) < needed
            and max(map(run_length, seed_starts)) <= max_run_length
        )
        flags.append(seed["size"] > _FEW_DOCUMENTS_THRESHOLD and can_defer)
        if flags[-1]:
            covered |= newly_covered
        else:
            deferred_starts.difference_update(seed_starts)
    return flags


def _build_item_seeds(benchmark: DataFrame, settings: TilingSettings) -> DataFrame:
    """Return one row per distinct seed of each item, with the token count ``needed`` for a leak."""
    items = benchmark.selectExpr("bigint(item_id) AS item_id", "text").dropna(
        subset="text"
    )
    item_seeds = map_in_chunks(
        items.distinct().selectExpr(
            "item_id", "xxhash64(item_id, text) AS item", "text"
        ),
        partial(_extract_seeds, settings.min_match, _MATCH_ALL_BLOOM_FILTER),
        f"item_id long, item long, {_SEEDS_SCHEMA}",
    )
    coverage_expr = f"ceil(round({settings.min_coverage}D * n_tokens, 9))"
    needed_expr = (
        f"least(greatest({coverage_expr}, {settings.min_tokens}), n_tokens) AS needed"
    )
    return item_seeds.selectExpr("*", needed_expr).withColumnRenamed(
        "starts", "item_starts"
    )


def _build_bloom_filter(seeds: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a Bloom filter that sets one bit per seed.

    The seed's high 32 bits select the word, and its low 6 bits select the bit within it.
    """
    bloom_filter = np.zeros(
        min(_BLOOM_WORDS_PER_SEED * n_seeds + 1, _MAX_BLOOM_WORDS), np.int64
    )
    word_index = expr(
        f"shiftright(shiftrightunsigned(seed, 32) * {len(bloom_filter)}, 32) AS word"
    )
    bits = expr("bit_or(shiftleft(1L, int(seed & 63))) AS bits")
    nonzero_words = seeds.groupBy(word_index).agg(bits).toArrow()
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _extract_seeds(
    width: int, sieve: np.ndarray, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield each text's distinct seeds with their tokens and start positions.

    Only seeds that pass the Bloom filter ``sieve`` are included.
    """
    words = Words.terms_of(batch["text"])
    tokens = words.hashes()
    offsets = lengths_to_offsets(words.counts)
    seeds = window_hashes(tokens, width)
    hits = np.flatnonzero(
        sieve[hash_to_range(seeds, len(sieve))] >> (seeds & np.uint64(63))
        & np.uint64(1)
    )
    rows = np.searchsorted(offsets, hits, "right") - 1
    order = np.lexsort([seeds[hits], rows])
    order = order[hits[order] + width <= offsets[rows[order] + 1]]
    hits, rows = hits[order], rows[order]

    group_starts = np.flatnonzero(run_start_mask(rows, seeds[hits]))
    seed_tokens = (
        tokens[hits[group_starts, None] + np.arange(width)].view(np.int64).ravel()
    )
    row_keys = batch.drop_columns("text").take(rows[group_starts])
    seed_columns = {
        "n_tokens": words.counts[rows[group_starts]],
        "seed": seeds[hits[group_starts]].view(np.int64),
        "tokens": pa.ListArray.from_arrays(
            np.arange(0, len(seed_tokens) + 1, width), seed_tokens
        ),
        "starts": pa.ListArray.from_arrays(
            np.append(group_starts, len(hits)), hits - offsets[rows]
        ),
    }
    yield pa.record_batch(
        {**dict(zip(row_keys.column_names, row_keys.columns)), **seed_columns}
    )


def _verify_leak_candidates(
    settings: TilingSettings, candidates: pa.RecordBatch
) -> pa.RecordBatch:
    """Tile candidate document-item pairs and return the leaks in the :func:`find_leaks` schema."""
    long_tile = max(settings.long_tile, settings.min_tokens)
    leak_rows, coverages, tilings = [], [], []
    for row, needed in enumerate(candidates["needed"].to_pylist()):
        tiles = _tile_shared_seeds(
            candidates["shared"][row].as_py(), settings.min_match
        )
        n_covered = sum(tile.length for tile in tiles)
        if n_covered >= needed or (tiles and tiles[0].length >= long_tile):
            leak_rows.append(row)
            coverages.append(n_covered / candidates["n_tokens"][row].as_py())
            tilings.append(tiles)
    leaks = candidates.select([*DOC_KEY, "doc_id", "item_id"]).take(
        pa.array(leak_rows, pa.int64())
    )
    leaks = leaks.append_column("coverage", pa.array(coverages, pa.float64()))
    return leaks.append_column("tiles", pa.array(tilings, _TILES_TYPE))


def _tile_shared_seeds(shared_seeds: list[dict], width: int) -> list[Tile]:
    """Run greedy string tiling on the item and text spans covered by their shared seeds."""
    item_positions, item_tokens = _reconstruct_token_spans(shared_seeds, "item_starts")
    text_positions, text_tokens = _reconstruct_token_spans(shared_seeds, "text_starts")
    return [
        Tile(item_positions[i], text_positions[t], n)
        for i, t, n in greedy_string_tiling(item_tokens, text_tokens, width)
    ]


def _reconstruct_token_spans(
    shared_seeds: list[dict], starts_field: str
) -> tuple[list[int], list[int | None]]:
    """Return the positions and tokens covered by one side's seeds, with ``None`` after each span."""
    tokens = {}
    for seed in shared_seeds:
        for start in seed[starts_field]:
            tokens.update(enumerate(seed["tokens"], start))
    positions = sorted({*tokens, *(position + 1 for position in tokens)})
    return positions, [tokens.get(position) for position in positions]
