"""Test maximal repeat detection and removal against brute-force substring enumeration."""

import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starlode.llm.repeats import Repeats
from starlode.llm.suffix_array import find_maximal_repeats
from starlode.llm.words import to_byte_buffers
from tests.helpers import count_materialized_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    mutate_text,
    assign_doc_ids,
    generate_prose,
)


def reference_maximal_repeats(strings, min_length):
    """Find maximal repeats in ``(content, has_duplicates)`` pairs by brute force.

    Strings with duplicates count twice. Each string boundary acts as a unique sentinel.
    """
    occurrences_by_substring = defaultdict(list)
    offset = 0
    for content, has_duplicates in strings:
        for start in range(len(content)):
            for end in range(start + min_length, len(content) + 1):
                for _ in range(1 + has_duplicates):
                    left = content[start - 1 : start]
                    right = content[end : end + 1]
                    occurrence = offset + start, left or object(), right or object()
                    occurrences_by_substring[content[start:end]].append(occurrence)
        offset += len(content)
    return sorted(
        (len(content), sorted(set(positions)))
        for content, occurrences in occurrences_by_substring.items()
        for positions, left_contexts, right_contexts in [zip(*occurrences)]
        if len(set(left_contexts)) > 1 and len(set(right_contexts)) > 1
    )


def reference_remove_repeats(rows, min_bytes):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = [False] * len(data)
        for start in range(len(data) - min_bytes + 1):
            if (window := data[start : start + min_bytes]) in seen:
                removal_mask[start : start + min_bytes] = [True] * min_bytes
            seen.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = (
            len(data),
            [(run[0], len(run)) for run in runs],
            retained_bytes,
        )
    return results


REPETITIVE_BYTES_STRATEGY = st.lists(
    st.sampled_from([b"aaaa", b"abab", b"b", b"\0\0\0"]), max_size=9
).map(b"".join)


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.tuples(REPETITIVE_BYTES_STRATEGY, st.booleans()), min_size=1, max_size=4
    )
)
def test_stack_scan_finds_all_maximal_repeats_and_positions(strings):
    contents, has_duplicates = zip(*strings)
    batches = find_maximal_repeats(
        *to_byte_buffers(pa.array(contents)), np.array(has_duplicates), 8
    )
    actual = [
        (length, sorted(repeat_positions.tolist()))
        for lengths, sizes, positions in batches
        for length, repeat_positions in zip(
            lengths, np.split(positions, np.cumsum(sizes))
        )
    ]
    assert sorted(actual) == reference_maximal_repeats(strings, 8)


@pytest.mark.parametrize(
    ("session", "min_bytes"), [("spark", 100), ("strained", 100), ("strained", 12)]
)
def test_removal_matches_sliding_window_reference(request, session, min_bytes):
    rng = random.Random(9)
    passage = generate_prose(rng, 60)
    line = generate_prose(rng, 14)[:80]
    base_text = generate_prose(rng, 150)
    digits = "".join(rng.choices("0123456789", k=100))
    rows = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *(
                f"{generate_prose(rng, 20)} {passage} {generate_prose(rng, 20)}"
                for _ in range(20)
            ),
            *(
                f"{generate_prose(rng, 20)} {line} {generate_prose(rng, 20)}"
                for _ in range(20)
            ),
            *(mutate_text(rng, base_text, rng.randint(0, 4)) for _ in range(25)),
            *[
                digits[:50],
                digits[50:],
                digits,
                digits[:99],
                f"x{digits}y{digits}{digits}",
            ],
            *[
                "é" * 400,
                "ab" * 51,
                "\0" * 230,
                f"{generate_prose(rng, 30_000)} {passage}",
            ],
        ]
    )
    repeats = Repeats.of(documents(request.getfixturevalue(session), rows), min_bytes)
    actual = {
        doc_id: (row.n_bytes, row.spans, row.kept)
        for doc_id, row in collect_by_doc_id(repeats.remove_later()).items()
    }
    assert actual == reference_remove_repeats(rows, min_bytes)


def test_groups_match_maximal_repeats_of_full_texts(any_session):
    rng = random.Random(11)
    base_text = generate_prose(rng, 25)
    texts = [
        *(mutate_text(rng, base_text, rng.randint(0, 2)) for _ in range(12)),
        "",
        "ab" * 20,
        "é" * 15,
    ]
    texts += ["".join(rng.choices(["aaaa", "abab", "b"], k=25)) for _ in range(6)]
    offsets = np.cumsum([0, *(len(text.encode()) for text in texts)])
    repeats = Repeats.of(documents(any_session, list(enumerate(texts))), 12)
    groups = defaultdict(list)
    for row in repeats.occurrences().collect():
        groups[row[:4]].append(offsets[row.doc_id] + row.start)
    actual = sorted(
        (length, sorted(positions)) for (_, _, length, _), positions in groups.items()
    )
    assert actual == reference_maximal_repeats(
        [(text.encode(), False) for text in texts], 12
    )
    assert all(
        (min(x), len(x)) == (offsets[doc_id] + start, n)
        for (doc_id, start, _, n), x in groups.items()
    )


def test_occurrences_have_identical_bytes_and_duplicate_rows_count_once(spark):
    rng = random.Random(10)
    passage = generate_prose(rng, 400)
    unrelated_text = generate_prose(rng, 50)
    rows = [
        (None, f"x{passage}"),
        (8, passage),
        (3, f"yy{passage}z"),
        (5, unrelated_text),
        (5, unrelated_text),
    ]
    repeats = Repeats.of(documents(spark, rows))
    bytes_by_id = {doc_id: text.encode() for doc_id, text in rows}
    groups = defaultdict(list)
    for row in repeats.occurrences().collect():
        groups[row[:3]].append(
            (row.doc_id, bytes_by_id[row.doc_id][row.start : row.start + row.length])
        )
    assert list(groups) == [(3, 2, len(bytes_by_id[8]))]
    for occurrences in groups.values():
        assert {doc_id for doc_id, _ in occurrences} == {None, 8, 3} and len(
            {x for _, x in occurrences}
        ) == 1
    retained_bytes = sorted(bytes(row.kept) for row in repeats.remove_later().collect())
    assert retained_bytes == sorted(
        [b"x", b"", bytes_by_id[3], bytes_by_id[5], bytes_by_id[5]]
    )


def test_returns_all_occurrences_of_repeated_word_without_materializing_them(spark):
    n = 600
    repeats = Repeats.of(documents(spark, [(1, f"<{'word ' * n}>")]))
    occurrences_df, n_materialized = count_materialized_rows(repeats.occurrences)
    actual = (
        occurrences_df.select("length", "n_occurrences", "start").toArrow().to_pydict()
    )
    expected = [
        (5 * k, n - k + 1, 1 + 5 * i) for k in range(20, n) for i in range(n - k + 1)
    ]
    assert sorted(zip(*actual.values())) == expected
    assert n_materialized < 20 * n


def test_empty_input(spark):
    assert Repeats.of(documents(spark, [])).remove_later().count() == 0
