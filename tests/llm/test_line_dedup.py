"""Test line deduplication against a brute-force all-pairs reference."""

import random
import string
from pathlib import Path

from starlode.llm.line_dedup import (
    _group_lines_by_document,
    dedup_lines,
    drop_duplicate_lines,
)
from starlode.scratch import new_scratch_path, scope
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    components,
    documents,
    mutate_text,
    assign_doc_ids,
    split,
    words,
)


def reference_line_dedup(rows):
    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in rows}
    shingles = {
        (doc_id, line_no): {line[i : i + 10] for i in range(max(len(line) - 9, 1))}
        for doc_id, lines in lines_by_doc.items()
        for line_no, line in enumerate(lines)
        if split(line)
    }
    duplicates = {
        key for key, first_key in components(shingles, 80).items() if key != first_key
    }
    results = {}
    for doc_id, lines in lines_by_doc.items():
        retained = [
            line
            for line_no, line in enumerate(lines)
            if (doc_id, line_no) not in duplicates
        ]
        results[doc_id] = (
            "\n".join(retained),
            sum(bool(split(x)) for x in lines),
            len(lines) - len(retained),
        )
    return results


def test_dedup_matches_all_pairs_reference(any_session):
    rng = random.Random(21)
    pool = [" ".join(words(rng, n)) for n in (1, 3, 8, 12, 20, 20, 60)] + [
        "😀漢字かな" * 3 + "é"
    ]

    def generate_line():
        unique = " ".join(words(rng, 10))
        near_duplicate = mutate_text(rng, rng.choice(pool), rng.randint(0, 2))
        return rng.choice([unique, near_duplicate, near_duplicate, pool[2], "", " \t"])

    rows = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *("\n".join(generate_line() for _ in range(5)) for _ in range(70)),
        ]
    )
    actual = collect_by_doc_id(dedup_lines(documents(any_session, rows)))
    assert {doc_id: row[1:] for doc_id, row in actual.items()} == reference_line_dedup(
        rows
    )


def test_finds_pairs_just_above_threshold_and_leaves_one_scratch_table(spark):
    rng, rows = random.Random(23), []
    for pair in range(2000):
        line = "".join(rng.choices(string.ascii_lowercase, k=104))
        rows += [(2 * pair, line), (2 * pair + 1, f"{line[:50]}#{line[51:]}")]
    with scope(spark):
        n_removed = sum(
            row.n_removed for row in dedup_lines(documents(spark, rows)).collect()
        )
        assert len(list(Path(new_scratch_path(spark, "any")).parent.iterdir())) == 1
    assert 0.995 * 2000 <= n_removed <= 2000


def test_handles_long_lines_duplicate_rows_and_emptied_documents(spark):
    rng = random.Random(22)
    long_line = " ".join(words(rng, 30_000))
    rows = [
        (1, long_line),
        (1, long_line),
        (2, f"own\n{mutate_text(rng, long_line, 50)}"),
        (None, "own\n"),
        (3, None),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_duplicate_lines(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row[:2] for row in deduped_df.collect()) == [
        (1, long_line),
        (1, long_line),
        (2, "own"),
        (3, ""),
    ]


def test_handles_document_with_many_lines(spark):
    docs = documents(spark, [(1, "\n".join(["again", ""] * 50_000))])
    assert drop_duplicate_lines(docs).first().text == "again" + "\n" * 50_000


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).count() == 0


def test_groups_lines_across_bitmap_word_boundaries(spark):
    lines = spark.range(400).selectExpr(
        "id % 2 AS doc", "0 AS variant", "int(id / 2) AS line_no"
    )
    positions_df = lines.where("line_no % 7 != 3")
    removed_df = positions_df.where("doc = 1 OR line_no IN (0, 64, 127, 198)")
    actual = {
        row.doc: sorted(row.line_nos)
        for row in _group_lines_by_document(positions_df, removed_df).collect()
    }
    expected_line_nos = [
        i for i in range(200) if i % 7 != 3 and i not in (0, 64, 127, 198)
    ]
    assert actual == {0: expected_line_nos, 1: []}


def test_counts_repeated_shingles_once_and_handles_leading_whitespace(spark):
    phrase = " ".join(words(random.Random(24), 20)) + " "
    rows = assign_doc_ids(
        [phrase * 9, phrase * 5 + "x", f"\t{phrase * 2}", "\x01\n \r\n\x01\n !\n !"]
    )
    actual = collect_by_doc_id(dedup_lines(documents(spark, rows)))
    assert {doc_id: row[1:] for doc_id, row in actual.items()} == reference_line_dedup(
        rows
    )
