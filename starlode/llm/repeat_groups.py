"""Extend the repeats found within fragments to maximal repeats in the full texts.

A maximal repeat starts with a left-diverse window (its occurrences are preceded by different bytes)
and ends with a right-diverse one. Every occurrence of such a window is an edge (start or end) of a
fragment-level repeat; the remaining edges are artifacts of fragmentation. Edges are therefore
verified against the full texts, and each span from a verified start to a verified end is checked in
the same way.

Both checks are aggregations over 128-bit digests, so a passage may occur in any number of documents.
A text that repeats a word n times has n² / 2 spans, but only n distinct ones. Identical, evenly
spaced spans are therefore stored as one row, called a *series*. Spans that extend past such a
periodic region are also pruned if their edge's contexts are no longer diverse at that length.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import islice, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from xxhash import xxh3_128, xxh3_128_digest

from starlode.llm.corpus import DOC_KEY
from starlode.llm.sieve import apply_bloom_filter
from starlode.llm.tasks import map_in_chunks
from starlode.operators.skew import KeyStats
from starlode.scratch import materialize

# Sentinel for positions before the start or past the end of a text. Treated as unequal to itself.
_NO_BYTE = -1

_KEY_SCHEMA = "doc long, variant int"
_EDGES_SCHEMA = f"{_KEY_SCHEMA}, runs array<long>, ats array<long>, is_end boolean, digest binary, beside long"
_BREAKS_SCHEMA = f"{_KEY_SCHEMA}, run long, at long, is_end boolean, reach long, digest binary, beside long"
_SERIES_COLUMNS = ("start", "step", "n_places")
_SPANS_SCHEMA = (
    f"{_KEY_SCHEMA}, start long, step long, n_places long, length long, digest binary, before long, "
    "after long"
)
_SPANS_PER_BATCH = 1 << 14


def find_maximal_occurrences(
    texts: DataFrame, fragment_repeats: DataFrame, min_bytes: int
) -> DataFrame:
    """Return one row per series of occurrences of a maximal repeat.

    The output has ``first, length, n_occurrences``, the document key and ``start, step, n_places``.
    ``fragment_repeats`` has each fragment's document key and ``start``, and the ``offsets, lengths``
    of its repeats.
    """
    texts_with_repeats = _join_texts(texts, fragment_repeats, "start, offsets, lengths")
    edges = materialize(
        map_in_chunks(texts_with_repeats, partial(_edges, min_bytes), _EDGES_SCHEMA)
    )
    window_stats = KeyStats.of(edges, "digest", is_diverse=_is_diverse("beside"))
    diverse_edges = window_stats.attach(edges, "is_diverse").where("is_diverse")
    verified_edges = diverse_edges.selectExpr(
        *DOC_KEY, "is_end", "inline(arrays_zip(runs, ats)) AS (run, at)"
    )

    texts_with_edges = _join_texts(
        texts,
        _with_length_bound(texts, verified_edges, min_bytes),
        "run, at, is_end, reach",
    )
    spans = materialize(
        map_in_chunks(
            texts_with_edges,
            partial(_extract_candidate_spans, min_bytes),
            _SPANS_SCHEMA,
        )
    )
    span_counts = spans.groupBy("digest").agg(
        expr("count(*) AS size"),
        expr("sum(n_places) AS n_occurrences"),
        expr("min(struct(doc, variant, start)) AS first"),
        expr(f"{_is_diverse('before')} AND {_is_diverse('after')} AS is_maximal"),
    )
    repeat_stats = KeyStats.of_counts(
        span_counts.where("n_occurrences > 1 AND is_maximal"), "digest"
    )
    occurrences = repeat_stats.attach(spans, "first", "n_occurrences")
    return occurrences.select(
        "first", "length", "n_occurrences", *DOC_KEY, *_SERIES_COLUMNS
    )


def _with_length_bound(texts: DataFrame, edges: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``reach``, an upper bound on the length of maximal repeats at an edge; null if unknown."""
    texts_with_edges = _join_texts(texts, edges, "run, at, is_end")
    breaks = materialize(
        map_in_chunks(
            texts_with_edges, partial(_find_period_breaks, min_bytes), _BREAKS_SCHEMA
        )
    )
    periodic = breaks.where("reach > 0")
    period_stats = KeyStats.of(periodic, "digest", is_diverse=_is_diverse("beside"))
    aperiodic = breaks.where("reach = 0").withColumn("is_diverse", lit(True))
    flagged_edges = period_stats.attach(periodic, "is_diverse").unionByName(aperiodic)
    return flagged_edges.withColumn("reach", expr("if(is_diverse, NULL, reach)"))


def _is_diverse(context_col: str) -> str:
    return (
        f"(min({context_col}) = {_NO_BYTE} OR min({context_col}) < max({context_col}))"
    )


def _join_texts(texts: DataFrame, df: DataFrame, fields: str) -> DataFrame:
    """Return one row per text with a match in ``df``, with the sorted distinct ``fields`` as ``marks``."""
    marks = expr(f"sort_array(collect_set(struct({fields}))) AS marks")
    marks_by_doc = materialize(df.groupBy(*DOC_KEY).agg(marks))
    return (
        apply_bloom_filter(texts, marks_by_doc, "doc")
        .join(marks_by_doc, list(DOC_KEY))
        .dropDuplicates(list(DOC_KEY))
    )


def _edges(min_bytes: int, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the start and end of each fragment-level repeat, grouped by the window inside that edge.

    A *run* is a gap-free sequence of repeated windows.
    """
    for row_index, (text, marks) in enumerate(
        zip(batch["text"].to_pylist(), batch["marks"])
    ):
        fragment_starts, offsets, lengths = marks.values.flatten()
        starts = (
            np.repeat(fragment_starts.to_numpy(), offsets.value_lengths())
            + offsets.flatten()
        )
        order = np.argsort(starts)
        starts, ends = starts[order], (starts + lengths.flatten())[order]
        runs = np.cumsum(
            starts + min_bytes > np.append(0, np.maximum.accumulate(ends)[:-1]) + 1
        )
        records = []
        for is_end, edges in [(False, starts), (True, ends)]:
            (positions, first_indices), by_window = np.unique(
                edges, return_index=True
            ), defaultdict(list)
            for run, pos in zip(runs[first_indices].tolist(), positions.tolist()):
                window = (
                    text[pos - min_bytes : pos]
                    if is_end
                    else text[pos : pos + min_bytes]
                )
                by_window[window].append((run, pos))
            for window, occurrences in by_window.items():
                context_byte, *other_bytes = {
                    _byte_at(text, pos if is_end else pos - 1) for _, pos in occurrences
                }
                digest = xxh3_128_digest(window, seed=is_end)
                records.append(
                    (
                        *zip(*occurrences),
                        is_end,
                        digest,
                        _NO_BYTE if other_bytes else context_byte,
                    )
                )
        yield _build_record_batch(
            batch, row_index, records, ["runs", "ats", "is_end", "digest", "beside"]
        )


def _find_period_breaks(
    min_bytes: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield each edge with the length of its periodic region as ``reach``, or 0 if aperiodic.

    The digest identifies the region plus the byte that breaks the period.
    """
    for row_index, (text, marks) in enumerate(
        zip(batch["text"].to_pylist(), batch["marks"])
    ):
        edges = [tuple(mark.values()) for mark in marks.as_py()]
        records = []
        for is_end, scan_text, scan_edges in [
            (False, text, edges),
            (True, text[::-1], edges[::-1]),
        ]:
            region_end = 0
            for run, pos in (edge[:2] for edge in scan_edges if edge[2] == is_end):
                start = len(scan_text) - pos if is_end else pos
                window = scan_text[start : start + min_bytes]
                period = window.find(window[: (min_bytes + 1) // 2], 1)
                if period < 0 or window[period:] != window[:-period]:
                    records.append((run, pos, is_end, 0, b"", _NO_BYTE))
                    continue
                if start + min_bytes > region_end:
                    region_end = (
                        start
                        + period
                        + _common_prefix_length(scan_text, start, start + period)
                    )
                reach = region_end - start
                digest = xxh3_128_digest(
                    window + scan_text[region_end : region_end + 1],
                    seed=2 * reach + is_end,
                )
                records.append(
                    (run, pos, is_end, reach, digest, _byte_at(scan_text, start - 1))
                )
        yield _build_record_batch(
            batch,
            row_index,
            records,
            ["run", "at", "is_end", "reach", "digest", "beside"],
        )


def _extract_candidate_spans(
    min_bytes: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the spans from each start to each later end in its run, with one row per series."""
    for row_index, (text, marks) in enumerate(
        zip(batch["text"].to_pylist(), batch["marks"])
    ):
        spans = _iter_text_spans(
            text, [tuple(x.values()) for x in marks.as_py()], min_bytes
        )
        while records := list(islice(spans, _SPANS_PER_BATCH)):
            yield _build_record_batch(
                batch,
                row_index,
                records,
                [*_SERIES_COLUMNS, "length", "digest", "before", "after"],
            )


def _iter_text_spans(
    text: bytes, edges: list[tuple], min_bytes: int
) -> Iterator[tuple]:
    ends = [
        (run, pos, pos - reach if reach else 0)
        for run, pos, is_end, reach in edges
        if is_end
    ]
    reach_by_start = {
        (run, pos): reach or len(text)
        for run, pos, is_end, reach in edges
        if not is_end
    }
    for run, start, min_end, step, region_end in _find_periods(
        text, list(reach_by_start), min_bytes
    ):
        stop = start + reach_by_start[run, start] + 1
        lo, hi = (bisect_left(ends, (run, pos)) for pos in (min_end, stop))
        hasher = xxh3_128()
        hashed_end = start
        byte_before = _byte_at(text, start - 1)
        for end in (pos for _, pos, min_start in ends[lo:hi] if min_start <= start):
            hasher.update(text[hashed_end:end])
            hashed_end, n_extra, context_bytes = (
                end,
                0,
                (byte_before, _byte_at(text, end)),
            )
            if end + step <= region_end:
                n_extra = (region_end - end) // step
                context_bytes = (
                    _context(text, pos, pos + n_extra * step)
                    for pos in (start - 1, end)
                )
            yield start, step, n_extra + 1, end - start, hasher.digest(), *context_bytes


def _find_periods(text: bytes, starts: list[tuple], min_bytes: int) -> Iterator[tuple]:
    """Yield ``run, start, min_end, step, region_end``: the text has period ``step`` up to ``region_end``.

    The first start in a periodic region represents the later starts up to ``region_end``, so their
    ``min_end``, the first end that still needs to be emitted, lies beyond it.
    """
    by_window = defaultdict(list)
    for run, start in starts:
        by_window[text[start : start + min_bytes]].append((run, start))
    for occurrences in by_window.values():
        region_end = 0
        for (run, start), next_occurrence in zip_longest(occurrences, occurrences[1:]):
            if start + min_bytes <= region_end or not next_occurrence:
                yield run, start, max(start + min_bytes, region_end + 1), 1, 0
            else:
                region_end = next_occurrence[1] + _common_prefix_length(
                    text, start, next_occurrence[1]
                )
                yield run, start, start + min_bytes, next_occurrence[
                    1
                ] - start, region_end


def _common_prefix_length(text: bytes, first: int, second: int) -> int:
    """Return the common prefix length of the suffixes at ``first`` and a later offset ``second``."""
    n, step = 0, 1
    while step:
        is_match = (
            text[first + n : first + n + step] == text[second + n : second + n + step]
        )
        n, step = (n + step, 2 * step) if is_match else (n, step // 2)
    return n


def _context(text: bytes, first: int, last: int) -> int:
    """Return the context byte shared by all spans in a series, or ``_NO_BYTE`` if it varies.

    Only the first or last span can have a different context byte.
    """
    return (
        _byte_at(text, first)
        if _byte_at(text, first) == _byte_at(text, last)
        else _NO_BYTE
    )


def _byte_at(text: bytes, pos: int) -> int:
    return text[pos] if 0 <= pos < len(text) else _NO_BYTE


def _build_record_batch(
    batch: pa.RecordBatch, row_index: int, records: list, column_names: list[str]
) -> pa.RecordBatch:
    key_columns = (pa.repeat(batch[name][row_index], len(records)) for name in DOC_KEY)
    return pa.record_batch(
        [*key_columns, *map(pa.array, zip(*records))], [*DOC_KEY, *column_names]
    )
