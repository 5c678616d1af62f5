"""Test SuperMinHash against a sequential reference and clustering against all-pairs comparison."""

import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa

from starlode.llm import linking
from starlode.llm.arrays import hash_to_range, mix64
from starlode.llm.near_duplicates import (
    NearDedupSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from starlode.llm.superminhash import signatures
from starlode.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    components,
    documents,
    mutate_text,
    assign_doc_ids,
    generate_prose,
    tokens,
)


def shingles(text, width):
    text_tokens = tokens(text)
    return {
        tuple(text_tokens[i : i + width])
        for i in range(max(len(text_tokens) - width + 1, bool(text_tokens)))
    }


def reference_signature(elements, n_slots):
    """Compute the signature without early stopping, visiting every slot for every element."""
    minima = [np.iinfo(np.int64).max] * n_slots
    for element in elements:
        slots = list(range(n_slots))
        for j in range(n_slots):
            hash_value = mix64(np.array([element]), j)
            swap_index = j + hash_to_range(hash_value, n_slots - j)[0]
            slots[j], slots[swap_index] = slots[swap_index], slots[j]
            minima[slots[j]] = min(
                minima[slots[j]], (j << 32) + int(hash_value[0]) % 2**32
            )
    return minima


def test_early_stopping_does_not_change_signatures():
    sizes = [0, 1, 2, 9, 120]
    elements = mix64(np.arange(sum(sizes)))
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    expected = [
        reference_signature(elements[set_ids == i], 16) for i in range(len(sizes))
    ]
    assert signatures(elements, set_ids, len(sizes), 16).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = mix64(np.arange(2000 * 40)).reshape(2000, 40)
    set_ids = np.repeat(np.arange(2000), 30)
    left, right = (
        signatures(x.ravel(), set_ids, 2000, 64)
        for x in (elements[:, :30], elements[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.005
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 64


def test_groups_match_all_pairs_reference(any_session):
    rng = random.Random(2)
    frequent_text, omitted_text, long_text, *chain = (
        generate_prose(rng, n) for n in (90, 90, 60_000, 80)
    )
    for _ in range(25):
        chain.append(mutate_text(rng, chain[-1], 1))
    rng.shuffle(chain)
    rows = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS * 2,
            *[frequent_text, frequent_text.upper().replace(" ", "\t ")] * 12,
            *(mutate_text(rng, frequent_text, rng.randint(1, 4)) for _ in range(50)),
            *(mutate_text(rng, omitted_text, rng.randint(1, 3)) for _ in range(40)),
            *chain,
            *(generate_prose(rng, 40) for _ in range(10)),
        ]
    )
    shingle_sets = {doc_id: shingles(text, 3) for doc_id, text in rows}
    expected = components(shingle_sets, 85) | {1: 1, 2: 1}
    rows += [(1, long_text), (2, mutate_text(rng, long_text, 300))]
    shingle_sets |= {doc_id: shingles(text, 3) for doc_id, text in rows[-2:]}
    actual = collect_by_doc_id(
        find_near_duplicate_groups(
            documents(any_session, rows), NearDedupSettings(3, 85)
        )
    )
    assert {doc_id: row[1:4] for doc_id, row in actual.items()} == {
        doc_id: (len(shingle_sets[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in expected.items()
    }


def cluster_single_bucket(spark, sets):
    """Cluster the sets in one LSH bucket and map each node to its component's smallest node."""
    contents = list(map(list, sets.values()))
    columns = {"node": list(sets), "buckets": [[7]] * len(sets), "content": contents}
    nodes_df = materialize(spark.createDataFrame(pa.table(columns)))
    component_ids = dict(
        linking.find_similarity_components(nodes_df, lambda _: nodes_df, 80).collect()
    )
    groups = {node: component_ids.get(node, node) for node in sets}
    min_node_by_group = {
        group: node for node, group in sorted(groups.items(), reverse=True)
    }
    return {node: min_node_by_group[group] for node, group in groups.items()}


def test_finds_non_pivot_edges_across_tiles(strained, monkeypatch):
    monkeypatch.setattr(linking, "_TILE_WEIGHT", 2000)
    rng = random.Random(3)
    sets = {node: set(rng.sample(range(13), rng.randint(7, 9))) for node in range(70)}
    groups = cluster_single_bucket(strained, sets)
    assert 1 < len(set(groups.values())) < len(sets)
    assert groups == components(sets, 80)


def test_prefix_filter_has_no_false_negatives(spark):
    """Each set combines a common template with a variable-size sample from a per-group pool."""
    rng = random.Random(5)
    sets = {}
    for node in range(400):
        group_pool = range(100 + node // 4 * 16, 118 + node // 4 * 16)
        template = rng.sample(range(40), rng.choice([38, 40, 40]))
        sets[node] = {
            *template,
            *rng.sample(group_pool, rng.choice([4, 8, 10, 12, 14, 16])),
        }
    sets[400] = {*range(40), -1, -2, -3, -4, -5, -6, -7}
    with patch.object(
        linking, "_prefix_pairs", wraps=linking._prefix_pairs
    ) as prefix_pairs_spy:
        groups = cluster_single_bucket(spark, sets)
    assert prefix_pairs_spy.called and 50 < len(set(groups.values())) < 300
    assert groups == components(sets, 80)


def test_shared_template_does_not_trigger_all_pairs_comparison(spark):
    sets = {
        node: {*range(40), *range(100 + node * 6, 107 + node * 6)}
        for node in range(3000)
    }
    pair_counts, original_links = [], linking._links

    def links_spy(pairs, percent):
        pair_counts.append(pairs.count())
        return original_links(pairs, percent)

    with patch.object(linking, "_links", links_spy):
        assert cluster_single_bucket(spark, sets) == {node: node for node in sets}
    assert pair_counts[0] < len(sets)


def test_prefix_filter_sorts_only_shared_delta_elements(spark):
    """Each unmatched node has two elements shared with its neighbours and ten unique ones."""
    unmatched_df = spark.range(200).selectExpr(
        "0L AS pivot",
        "id AS node",
        "id AS component",
        "100 AS n",
        "12 AS n_delta",
        "200 AS n_strays",
        "concat(sequence(10 * id, 10 * id + 9), array(-1 - id, -1 - (id + 1) % 200)) AS delta",
    )
    element_counts = []
    original_elements = linking._elements

    def elements_spy(df):
        element_counts.append(original_elements(df).count())
        return original_elements(df)

    with patch.object(linking, "_elements", elements_spy):
        pairs_df, filtered_df = linking._prefix_pairs(unmatched_df, 80)
    neighbor_pairs = {(0, *sorted([node, (node + 1) % 200])) for node in range(200)}
    assert (
        set(map(tuple, pairs_df.collect())) == neighbor_pairs
        and filtered_df.count() == 200
    )
    assert element_counts == [200 * 12, 200 * 2]


def test_large_non_pivot_component_skips_prefix_filter_and_internal_pairs(spark):
    sets = {node: {*range(40), 100 + node} for node in range(300)}
    sets |= {300: {*range(1000, 1040)}, 301: {*range(2000, 2040)}}
    contents = [sorted(members) for members in sets.values()]
    # Node 301 is the first band's pivot; the second band connects the large group independently.
    buckets = [[7, 8 if node < 300 else 9] for node in sets] + [
        [n, 9] for n in range(400, 710)
    ]
    contents += [sorted(sets[301])] * 310
    columns = {"node": range(len(buckets)), "buckets": buckets, "content": contents}
    nodes_df = materialize(spark.createDataFrame(pa.table(columns)))
    with patch.object(
        linking, "_prefix_pairs", wraps=linking._prefix_pairs
    ) as prefix_pairs_spy:
        components_df = linking.find_similarity_components(
            nodes_df, lambda _: nodes_df, 80
        )
    assert sorted(
        n for _, n in components_df.groupBy("component").count().collect()
    ) == [300, 311]
    assert not prefix_pairs_spy.called


def test_deduplication_handles_duplicate_rows_and_ids(spark):
    rng = random.Random(4)
    a, b, c = (generate_prose(rng, 200) for _ in range(3))
    docs_df = documents(
        spark,
        [(5, a), (5, a), (5, b), (7, mutate_text(rng, a, 1)), (None, b), (None, c)],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        (row.text, row.doc_id) for row in deduplicated_df.collect()
    ) == sorted([(a, 5), (b, 5), (c, None)])


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
