"""Find repeated substrings with suffix arrays and remove all but their first occurrence.

A single suffix array would be many times the size of the corpus, so suffixes are partitioned by
content. The *anchor* (minimizer) of a ``min_bytes`` window is the minimum hash of its short spans,
and consecutive windows with the same anchor form a *fragment*. Identical windows have identical
anchors, so:

* a fragment whose anchor occurs only once contains no repeat, and its bytes are never shuffled;
* each anchor's fragments can be deduplicated and searched independently.

Duplicate fragments are identified by their anchor and a 64-bit digest; all other repeats are found
by comparing bytes. A hot anchor, with too many distinct fragments for one task, is repartitioned by
window. A long repeated passage is detected as a chain of overlapping repeats. That is sufficient
for removal; for reporting, :mod:`starlode.llm.repeat_groups` extends them to maximal repeats over
the full texts.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, crc32, expr, struct, xxhash64

from starlode.llm.arrays import (
    split_by_weight,
    list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
    struct_array,
)
from starlode.llm.corpus import DOC_KEY, NULL_ID_SENTINEL, keyed
from starlode.llm.repeat_groups import find_maximal_occurrences
from starlode.llm.suffix_array import find_maximal_repeats, span_hashes
from starlode.llm.tasks import CHUNK_BYTES, map_in_chunks
from starlode.llm.words import from_byte_buffers, to_byte_buffers
from starlode.operators.sizing import spread
from starlode.operators.skew import KeyStats
from starlode.scratch import materialize, materialize_with_cleanup, release

_FRAGMENT_COLUMNS = ["fragment", "anchor"]
_POSITION_TYPE = "struct<doc: long, variant: int, start: int>"
_SPANS_TYPE = "array<struct<start: long, length: long>>"
_FRAGMENT_METADATA_SCHEMA = (
    f"fragment long, anchor long, place {_POSITION_TYPE}, has_copies boolean"
)
_ANCHOR_CHUNK_BYTES = 1 << 17

# Maps a batch of complete anchor groups to `offset, length, origin` rows within their fragments.
RepeatReporter = Callable[[int, pa.RecordBatch], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class Repeats:
    """Index of repeated substrings of at least ``min_bytes`` in the UTF-8 texts of a corpus.

    Repeats never cross document boundaries, but occurrences may overlap. The first occurrence is
    determined by ascending id (nulls last), then by start offset. Rows with the same id and text
    are treated as one document and do not count as repeats of each other. An empty table has no
    repeats. Texts are never split, so memory usage is proportional to text length.
    """

    texts: DataFrame
    min_bytes: int
    places: DataFrame
    fragments: KeyStats

    @classmethod
    def of(cls, docs: DataFrame, min_bytes: int = 100) -> "Repeats":
        """Index the distinct fragments that have a repeated anchor, and all their positions."""
        if min_bytes < 8:
            raise ValueError(f"min_bytes must be at least 8, got {min_bytes}")
        texts_df = keyed(docs).withColumn("text", col("text").cast("binary"))
        fragment_fields = "fragment: long, anchor: long, start: int, length: int"
        fragments_df = map_in_chunks(
            texts_df,
            partial(_split_into_fragments, min_bytes),
            f"doc long, variant int, fragments array<struct<{fragment_fields}>>",
            piece_bytes=_ANCHOR_CHUNK_BYTES,
        ).selectExpr(*DOC_KEY, "inline(fragments)")
        anchor_stats = KeyStats.of(fragments_df, "anchor", min_size=2)
        positions_df = materialize(
            anchor_stats.join(
                fragments_df, anchor_stats.table.drop("size"), "left_semi"
            )
        )
        release(anchor_stats.table)

        position_expr = "struct(doc, variant, start)"
        distinct_df = positions_df.groupBy(*_FRAGMENT_COLUMNS, "length").agg(
            expr("count(*) AS size"),
            expr(f"min({position_expr}) AS place"),
            expr(f"min({position_expr}) < max({position_expr}) AS has_copies"),
        )
        return cls(
            texts_df,
            min_bytes,
            positions_df,
            KeyStats.of_counts(distinct_df, "fragment"),
        )

    def occurrences(self) -> DataFrame:
        """Return one row per occurrence of each maximal repeat.

        The columns are ``first_doc_id, first_start, length, n_occurrences, doc_id, start``. The
        first three identify the repeat, and starts are zero-based byte offsets. A repeat is maximal
        if extending it in either direction loses an occurrence. Repeats can nest, so a text that
        others diverge from at n positions can contain up to n^2 / 2 of them. Evenly spaced
        occurrences are materialized as a single row and exploded lazily when the result is read.
        """

        def build_occurrence_series() -> DataFrame:
            matches_df = (
                self._search(_report_longest_occurrences)
                .groupBy(*_FRAGMENT_COLUMNS)
                .agg(expr("collect_list(struct(offset, length)) AS own"))
                .selectExpr(
                    *_FRAGMENT_COLUMNS, "own.offset AS offsets", "own.length AS lengths"
                )
            )
            located_matches_df = self._at_every_place(matches_df)
            return find_maximal_occurrences(
                self.texts, located_matches_df, self.min_bytes
            ).selectExpr(
                f"nullif(first.doc, {NULL_ID_SENTINEL}) AS first_doc_id",
                "first.start AS first_start",
                "length",
                "n_occurrences",
                f"nullif(doc, {NULL_ID_SENTINEL}) AS doc_id",
                "start",
                "step",
                "n_places",
            )

        series_df = materialize_with_cleanup(
            self.texts.sparkSession, build_occurrence_series
        )
        start_col = expr(
            "explode(sequence(start, start + (n_places - 1) * step, step))"
        )
        occurrences_df = spread(series_df, "doc_id", "start", "length").withColumn(
            "start", start_col
        )
        return occurrences_df.drop("step", "n_places")

    def remove_later(self) -> DataFrame:
        """Remove all but the first occurrence of each repeat from the texts.

        Returns ``doc_id, n_bytes, spans, kept`` for every input row. ``spans`` holds the merged
        byte ranges that were removed. ``kept`` is the remaining text, as binary because a span may
        end inside a multibyte character. An empty or null text has zero bytes and no spans.
        """
        matches_df = self._search(_report_covering_occurrences)
        first_copy_spans_df = (
            matches_df.withColumn("own", expr(_shift_position("place", "offset")))
            .where("NOT own <=> origin")
            .select("own.*", "length")
        )
        # The repeats in a duplicated fragment cover it from its start, so they merge into one span.
        merged_spans_df = (
            matches_df.where("has_copies")
            .groupBy(*_FRAGMENT_COLUMNS, "place")
            .agg(expr("max(offset + length) AS length"))
        )
        later_copy_spans_df = (
            self._at_every_place(merged_spans_df)
            .where("struct(doc, variant, start) != place")
            .select(*DOC_KEY, "start", "length")
        )
        removal_spans_df = materialize(
            first_copy_spans_df.unionByName(later_copy_spans_df)
            .groupBy(*DOC_KEY)
            .agg(expr("collect_list(struct(start, length)) AS cuts"))
        )
        joined_df = self.texts.join(removal_spans_df, list(DOC_KEY), "left")
        joined_df = joined_df.selectExpr("bigint(doc_id) AS doc_id", "text", "cuts")
        return map_in_chunks(
            joined_df,
            _remove_spans,
            f"doc_id long, n_bytes long, spans {_SPANS_TYPE}, kept binary",
        )

    def _at_every_place(self, per_fragment_df: DataFrame) -> DataFrame:
        return self.fragments.join(
            self.places.drop("length"), per_fragment_df, also_on=["anchor"]
        )

    def _search(self, reporter: RepeatReporter) -> DataFrame:
        """Find the repeats within the distinct fragments.

        Returns ``fragment, anchor, place, has_copies, offset, length, origin``. ``place`` is the
        fragment's first position in the corpus, and ``origin`` is the repeat's first position.
        """
        min_bytes = self.min_bytes
        anchor_stats = KeyStats.of(self.fragments.table, "anchor", min_size=2)
        fragments_df = self._with_content()
        matches_df = materialize(
            _search_by_key(
                "anchor", anchor_stats.ordinary(fragments_df), reporter, min_bytes
            )
        )
        if anchor_stats.has_hot_keys:
            hot_fragments_df = materialize(
                anchor_stats.cluster(anchor_stats.hot(fragments_df))
            )
            matches_df = matches_df.unionByName(
                _search_by_window(hot_fragments_df, min_bytes)
            )
        release(fragments_df)
        return matches_df

    def _with_content(self) -> DataFrame:
        """Return the distinct fragments with their bytes, each read from its first position."""
        doc_fragments_df = self.fragments.table.groupBy(
            *(f"place.{name}" for name in DOC_KEY)
        ).agg(
            collect_list(
                struct(*_FRAGMENT_COLUMNS, "place", "has_copies", "length")
            ).alias("wanted")
        )
        joined_df = (
            self.texts.join(doc_fragments_df, list(DOC_KEY))
            .dropDuplicates(list(DOC_KEY))
            .select("text", "wanted")
        )
        return materialize(
            map_in_chunks(
                joined_df,
                _extract_fragment_contents,
                f"{_FRAGMENT_METADATA_SCHEMA}, content binary",
            )
        )


def _shift_position(position: str, offset: str) -> str:
    return f"CAST(struct({position}.doc, {position}.variant, {position}.start + {offset}) AS {_POSITION_TYPE})"


def _split_into_fragments(
    min_bytes: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Split each text into fragments so that every window belongs to exactly one fragment."""
    data, offsets = to_byte_buffers(batch["text"])
    span_bytes = max(8, 2 * min_bytes // 5)
    anchors = hashes = span_hashes(data, span_bytes)
    n_covered, n_spans = 1, min_bytes - span_bytes + 1
    while n_covered < n_spans:
        step = min(n_covered, n_spans - n_covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        n_covered += step

    window_limits = offsets[1:] - min_bytes + 1
    run_starts = np.union1d(np.flatnonzero(run_start_mask(anchors)), offsets[:-1])
    rows = np.searchsorted(offsets[:-1], run_starts, "right") - 1
    run_ends = np.minimum(np.append(run_starts[1:], len(anchors)), window_limits[rows])
    # Periodic text can keep the same anchor indefinitely, so split runs every `n_spans` windows.
    n_parts = np.maximum(-((run_starts - run_ends) // n_spans), 0)
    run_indices = lengths_to_parent_indices(n_parts)
    starts, rows = (
        run_starts[run_indices] + n_spans * concat_ranges(0, n_parts),
        rows[run_indices],
    )
    lengths = np.minimum(run_ends[run_indices] - starts, n_spans) + min_bytes - 1

    # If a window starts with its anchor and the next window has the same anchor, the anchor recurs
    # within the fragment. Emit such fragments twice so that the anchor counts as repeated.
    leading_anchors = np.flatnonzero(hashes[: len(anchors)][:-1] == anchors[:-1])
    leading_anchors = leading_anchors[
        anchors[leading_anchors] == anchors[leading_anchors + 1]
    ]
    last_window_starts = starts + lengths - min_bytes
    anchor_recurs = np.searchsorted(leading_anchors, starts) < np.searchsorted(
        leading_anchors, last_window_starts
    )
    starts, lengths, rows = (
        np.repeat(column, 1 + anchor_recurs) for column in (starts, lengths, rows)
    )

    digests = mix64(lengths)
    for span_offset in range(0, n_spans + min_bytes, span_bytes):
        digests = mix64(
            digests ^ hashes[starts + np.minimum(span_offset, lengths - span_bytes)]
        )
    fragments = struct_array(
        fragment=digests.view(np.int64),
        anchor=anchors[starts].view(np.int64),
        start=(starts - offsets[rows]).astype(np.int32),
        length=lengths.astype(np.int32),
    )
    fragment_lists = list_array(fragments, np.bincount(rows, minlength=len(batch)))
    yield batch.select(DOC_KEY).append_column("fragments", fragment_lists)


def _extract_fragment_contents(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    data, offsets = to_byte_buffers(batch["text"])
    fragments = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
    rows = lengths_to_parent_indices(batch["wanted"].value_lengths().to_numpy())
    lengths = fragments["length"].to_numpy()
    starts = offsets[rows] + fragments["place"].field("start").to_numpy()
    contents = from_byte_buffers(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )
    yield fragments.drop_columns("length").append_column("content", contents)


def _search_by_key(
    key: str, fragments_df: DataFrame, reporter: RepeatReporter, min_bytes: int
) -> DataFrame:
    """Partition the fragments by ``key`` and run ``reporter`` on batches of complete key groups."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_key(batches, key):
            yield from reporter(min_bytes, batch)

    schema = (
        f"{_FRAGMENT_METADATA_SCHEMA}, offset int, length int, origin {_POSITION_TYPE}"
    )
    return (
        fragments_df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(search_partition, schema)
    )


def _search_by_window(fragments_df: DataFrame, min_bytes: int) -> DataFrame:
    """Search each window as its own fragment, so that duplicates are combined before the shuffle."""
    windows_df = (
        fragments_df.selectExpr(
            "*", f"explode(sequence(0, length(content) - {min_bytes})) AS offset"
        )
        .withColumn("content", expr(f"substring(content, offset + 1, {min_bytes})"))
        .withColumns({"window": xxhash64("content"), "checksum": crc32("content")})
    )
    window_counts_df = windows_df.groupBy("window", "checksum").agg(
        expr("sum(1 + int(has_copies)) AS size"),
        expr(f"min({_shift_position('place', 'offset')}) AS place"),
        expr("first(content) AS content"),
    )
    window_stats = KeyStats.of_counts(window_counts_df.where("size > 1"), "window")
    window_fragments_df = window_stats.table.selectExpr(
        "window AS fragment",
        "checksum AS anchor",
        "place",
        "true AS has_copies",
        "content",
    )
    window_matches_df = _search_by_key(
        "fragment", window_fragments_df, _report_all_occurrences, min_bytes
    ).selectExpr("fragment AS window", "anchor AS checksum", "length", "origin")
    matches_df = window_stats.join(
        windows_df.drop("content"), materialize(window_matches_df), also_on=["checksum"]
    )
    return materialize(matches_df.drop("window", "checksum"))


def _groups(min_bytes: int, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield arrays of each occurrence's batch position, length and first-occurrence position."""
    data, offsets = to_byte_buffers(batch["content"])
    doc, variant, start = (field.to_numpy() for field in batch["place"].flatten())
    doc_order = np.lexsort([variant, doc])
    doc_ranks = np.empty(len(batch), np.int64)
    doc_ranks[doc_order] = np.cumsum(run_start_mask(doc[doc_order], variant[doc_order]))
    corpus_order = concat_ranges((doc_ranks << 32) + start, np.diff(offsets))
    has_copies = batch["has_copies"].to_numpy(zero_copy_only=False)
    for lengths, counts, positions in find_maximal_repeats(
        data, offsets, has_copies, min_bytes
    ):
        repeat_ids = lengths_to_parent_indices(counts)
        sort_keys = corpus_order[positions]
        is_first = (
            sort_keys
            == np.minimum.reduceat(sort_keys, lengths_to_offsets(counts)[:-1])[
                repeat_ids
            ]
        )
        first_positions = np.empty(len(counts), np.int64)
        first_positions[repeat_ids[is_first]] = positions[is_first]
        yield positions, lengths[repeat_ids], np.where(
            is_first, positions, first_positions[repeat_ids]
        )


def _report_all_occurrences(
    min_bytes: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for positions, lengths, first_positions in _groups(min_bytes, batch):
        yield _build_occurrence_batch(batch, positions, lengths, first_positions)


def _report_longest_occurrences(
    min_bytes: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the longest occurrence per start and per end, which preserves all occurrence boundaries."""
    longest_by_start, longest_by_end = np.zeros(
        (2, len(to_byte_buffers(batch["content"])[0]) + 1), np.int64
    )
    for positions, lengths, _ in _groups(min_bytes, batch):
        np.maximum.at(longest_by_start, positions, lengths)
        np.maximum.at(longest_by_end, positions + lengths, lengths)
    starts = np.flatnonzero(longest_by_start)
    longest_by_end[starts + longest_by_start[starts]] = 0
    ends = np.flatnonzero(longest_by_end)
    yield _build_occurrence_batch(batch, starts, longest_by_start[starts], None)
    yield _build_occurrence_batch(
        batch, ends - longest_by_end[ends], longest_by_end[ends], None
    )


def _report_covering_occurrences(
    min_bytes: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield a compact set of rows that removes the same bytes as the full set of occurrences.

    Periodic text has a very large number of occurrences, so later ones are merged into spans with
    a null origin. A first occurrence matters only for duplicates of its fragment, where the one
    that spans the whole fragment covers the rest.
    """
    data, offsets = to_byte_buffers(batch["content"])
    longest_later, longest = np.zeros((2, len(data)), np.int64)
    for positions, lengths, first_positions in _groups(min_bytes, batch):
        np.maximum.at(longest, positions, lengths)
        np.maximum.at(
            longest_later, positions, lengths * (positions != first_positions)
        )
    starts = np.flatnonzero(longest_later)
    rows = np.searchsorted(offsets, starts, "right") - 1
    _, starts, ends = _merge_intervals(rows, starts, starts + longest_later[starts])
    yield _build_occurrence_batch(batch, starts, ends - starts, None)
    duplicate_starts = offsets[:-1][batch["has_copies"].to_numpy(zero_copy_only=False)]
    yield _build_occurrence_batch(
        batch, duplicate_starts, longest[duplicate_starts], duplicate_starts
    )


def _build_occurrence_batch(
    batch: pa.RecordBatch,
    positions: np.ndarray,
    lengths: np.ndarray,
    first_positions: np.ndarray | None,
) -> pa.RecordBatch:
    _, offsets = to_byte_buffers(batch["content"])

    def to_row_and_offset(batch_positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = np.searchsorted(offsets, batch_positions, "right") - 1
        return rows, (batch_positions - offsets[rows]).astype(np.int32)

    origins = pa.nulls(len(positions), batch["place"].type)
    if first_positions is not None:
        rows, offset = to_row_and_offset(first_positions)
        doc, variant, start = batch["place"].take(rows).flatten()
        origins = struct_array(
            doc=doc, variant=variant, start=start.to_numpy() + offset
        )
    rows, offset = to_row_and_offset(positions)
    fragment_columns = {
        name: batch[name].take(rows)
        for name in (*_FRAGMENT_COLUMNS, "place", "has_copies")
    }
    occurrence_columns = {
        "offset": offset,
        "length": lengths.astype(np.int32),
        "origin": origins,
    }
    return pa.record_batch(fragment_columns | occurrence_columns)


def _rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by ``key`` into size-bounded chunks without splitting a key group."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        group_offsets = np.append(
            np.flatnonzero(run_start_mask(batch[key].to_numpy())), len(batch)
        )
        *complete_chunks, last_chunk = split_by_weight(
            np.diff(to_byte_buffers(batch["content"])[1][group_offsets]), CHUNK_BYTES
        )
        for chunk in complete_chunks:
            yield batch[group_offsets[chunk.start] : group_offsets[chunk.stop]]
        remainder = batch[group_offsets[last_chunk.start] :]
    if remainder is not None:
        yield remainder


def _merge_intervals(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent or overlapping intervals within each row. Input must be sorted by start."""
    running_max_end = np.maximum.accumulate(ends)
    is_new_interval = run_start_mask(rows)
    is_new_interval[1:] |= starts[1:] > running_max_end[:-1]
    return (
        rows[is_new_interval],
        starts[is_new_interval],
        running_max_end[np.roll(is_new_interval, -1)],
    )


def _remove_spans(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Merge each text's ``cuts`` into maximal spans and remove them from the text."""
    data, offsets = to_byte_buffers(batch["text"])
    rows = lengths_to_parent_indices(
        batch["cuts"].value_lengths().fill_null(0).to_numpy()
    )
    start, length = (field.to_numpy() for field in batch["cuts"].flatten().flatten())
    order = np.argsort(offsets[rows] + start)
    starts = offsets[rows] + start[order]
    rows, starts, ends = _merge_intervals(rows, starts, starts + length[order])

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    n_spans = np.bincount(rows, minlength=len(batch))
    bytes_removed_before = lengths_to_offsets(ends - starts)[
        lengths_to_offsets(n_spans)
    ]
    spans = struct_array(start=starts - offsets[rows], length=ends - starts)
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": list_array(spans, n_spans),
            "kept": from_byte_buffers(data[keep_mask], offsets - bytes_removed_before),
        }
    )
