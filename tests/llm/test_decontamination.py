"""Test greedy string tiling against a reference, and decontamination on injected leaks."""

import random
from functools import partial

from hypothesis import given, settings
from hypothesis import strategies as st

from starlode.llm.decontamination import (
    detect_contamination,
    decontaminate,
    find_leaks,
    find_unmatchable_items,
)
from starlode.llm.tiling import greedy_string_tiling
from tests.helpers import count_materialized_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    assign_doc_ids,
    generate_prose,
    words,
)


def reference_greedy_tiling(item, text, min_match):
    item, text, tiles = list(item), list(text), []

    def match_length(i, t):
        pairs = list(zip(item[i:], text[t:]))
        return next(
            (n for n, (a, b) in enumerate(pairs) if a is None or a != b), len(pairs)
        )

    while True:
        starts = ((i, t) for i in range(len(item)) for t in range(len(text)))
        i, t = max(starts, key=lambda start: match_length(*start), default=(0, 0))
        if (n := match_length(i, t)) < min_match:
            return tiles
        tiles.append((i, t, n))
        item[i : i + n] = text[t : t + n] = [None] * n


def benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), max_size=25),
    st.lists(st.integers(0, 2) | st.none(), max_size=30),
    st.integers(1, 4),
)
def test_tiling_matches_reference(item, text, min_match):
    assert greedy_string_tiling(item, text, min_match) == reference_greedy_tiling(
        item, text, min_match
    )


def test_finds_all_leaks_regardless_of_seed_partitioning(any_session):
    rng = random.Random(5)
    items, texts = (
        [rng.choices("abc", k=rng.randint(0, n)) for _ in range(20)] for n in (20, 90)
    )
    expected = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = reference_greedy_tiling(item, text, 4)
            if tiles and sum(n for _, _, n in tiles) >= min(
                max(8, len(item) / 2), len(item)
            ):
                expected[doc_id, item_id] = tiles
    docs = documents(any_session, list(enumerate(map(" ".join, texts))))
    leaks = find_leaks(docs, benchmark(any_session, map(" ".join, items)))
    assert expected
    assert {
        (x.doc_id, x.item_id): list(map(tuple, x.tiles)) for x in leaks.collect()
    } == expected


def test_detects_injected_leaks_and_keeps_clean_documents(any_session):
    rng = random.Random(6)
    item = words(rng, 40)
    leaks = {
        " ".join(item): 1.0,
        generate_prose(rng, 80_000) + " " + " ".join(item): 1.0,
        " zz ".join(" ".join(item[i : i + 5]) for i in range(35, -1, -5)): 1.0,
        ",\n".join(item).upper(): 1.0,
        " ".join(item[:20]): 0.5,
        " ".join([*item[:10], "zz", *item[10:20]]): 0.5,
        " zz ".join([" ".join(item[:19])] * 3): 19 / 40,
    }
    below_threshold = " zz ".join([" ".join(item[:12]), " ".join(item[12:19])] * 3)
    clean = [
        *EDGE_CASE_TEXTS,
        below_threshold,
        *(generate_prose(rng, 300) for _ in range(9)),
    ]
    rows = assign_doc_ids([*leaks, *clean])
    docs = documents(any_session, [*rows, rows[0], (None, " ".join(item))])
    items = benchmark(
        any_session, [None, "", "two words", " ".join(item), " ".join(item)]
    )

    actual = collect_by_doc_id(detect_contamination(docs, items))
    for doc_id, text in [*rows, (None, " ".join(item))]:
        expected = (True, 2, leaks[text], 3) if text in leaks else (False, 0, 0, None)
        assert actual[doc_id][1:] == expected
    decontaminated_df = decontaminate(docs, items)
    assert decontaminated_df.columns == docs.columns
    assert {row.text for row in decontaminated_df.collect()} == set(clean)


def test_single_long_tile_is_flagged_regardless_of_coverage(spark):
    item = [f"w{i}" for i in range(59)]
    texts = [
        item[:29],
        item[:13],
        item[-13:],
        item[20:32],
        [*item[:12], "zz", *item[9:21]],
    ]
    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    leaks = find_leaks(docs, benchmark(spark, [" ".join(item)])).collect()
    assert {x.doc_id: x.coverage for x in leaks} == {0: 29 / 59, 1: 13 / 59, 2: 13 / 59}


def test_short_items_require_full_match_and_unmatchable_items_are_logged(spark, caplog):
    question = "who wrote the tale of two cities"
    items = benchmark(spark, [question, "name a red fruit", "why so sad", "", None])
    texts = [f"So, {question}?", question[:-7], "Name a red fruit.", "why so sad"]
    leaks = find_leaks(documents(spark, list(enumerate(texts))), items).collect()
    assert sorted((x.doc_id, x.item_id) for x in leaks) == [(0, 0), (2, 1)]
    assert sorted(x.item_id for x in find_unmatchable_items(items).collect()) == [
        2,
        3,
        4,
    ]
    assert "3 items have under 4 tokens" in caplog.text


def test_shared_question_prefix_does_not_cause_join_explosion(spark):
    n = 500
    prefix = "which of the following is true about"
    items, texts = ([prefix + f" {side}{i}" * 13 for i in range(n)] for side in "it")
    texts[0] = " ".join(items[9].split()[:10])
    docs = documents(spark, list(enumerate(texts)))
    search = partial(find_leaks, docs, benchmark(spark, items))
    leaks, n_joined = count_materialized_rows(search, having=["doc", "item"])
    assert [(x.doc_id, x.item_id, x.coverage) for x in leaks.collect()] == [(0, 9, 0.5)]
    assert n_joined < 5 * n


def test_benchmark_is_not_collected_to_driver(strained, monkeypatch):
    items = [
        f"which of these is {' '.join(f'w{n}x{i}' for i in range(8))}"
        for n in range(30)
    ]
    docs = documents(strained, list(enumerate(items)))
    collected_columns = set()

    def spy_on(method):
        return lambda df: collected_columns.update(df.columns) or method(df)

    for name in ("collect", "toArrow", "toPandas", "toLocalIterator"):
        monkeypatch.setattr(type(docs), name, spy_on(getattr(type(docs), name)))
    leaks = find_leaks(docs, benchmark(strained, items)).collect()
    assert sorted((x.doc_id, x.item_id) for x in leaks) == [(n, n) for n in range(30)]
    assert not collected_columns & {"text", "tokens", "seed"}


def test_empty_tables(spark):
    assert (
        detect_contamination(documents(spark, []), benchmark(spark, ["a b c"])).count()
        == 0
    )
    assert (
        decontaminate(
            documents(spark, [(1, "a b c d e")]), benchmark(spark, [])
        ).count()
        == 1
    )
