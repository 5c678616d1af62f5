"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import os
import random
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starlode.llm.arrays import lengths_to_parent_indices
from starlode.llm.bpe import BpeCodec, Vocabulary
from starlode.llm.bpe_merges import MergeRules
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    assign_doc_ids,
    generate_prose,
)

FRAGMENTS = [
    *"aeT'.,!1 \n\t  　\x85\x1céÉßΣİ́😀漢",
    *[
        "'s",
        "'ll",
        "the",
        " word",
        "ing",
        "  ",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
        "</w>",
    ],
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return Path(os.environ["TOKENIZER_DIR"]) / request.param


def test_edge_case_texts_match_reference_tokenizer(path):
    rng = random.Random(19)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(4000)]
    code_points = [*range(0x600), *rng.sample(range(0xE000, 0x20000), 2000)]
    texts += [f"a{chr(code)} b {chr(code)}e." for code in code_points]
    texts += [letter * n for letter in "a!. " for n in (2, 3, 7, 33, 1001)]
    texts += [
        "".join(rng.choices(letters, k=100_000))
        for letters in ("ab", "etaoinshrdlu", "漢字")
    ]
    reference = Tokenizer.from_file(str(path))
    vocabulary = Vocabulary(path.read_text())
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    decoded = [
        reference.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]
    assert vocabulary.decode(ids).to_pylist() == decoded


def test_documents_round_trip(spark, path):
    rng = random.Random(20)
    rows = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_prose(rng, 50_000),
            generate_prose(rng, 2000).replace(" ", ""),
        ]
    )
    rows.append((None, "no id"))
    reference = Tokenizer.from_file(str(path))
    codec = BpeCodec(spark, path.as_uri())
    encoded_df = codec.encode(documents(spark, [*rows, rows[0]]), with_decoded=True)
    actual = collect_by_doc_id(encoded_df)
    decoded = collect_by_doc_id(codec.decode(encoded_df))
    for doc_id, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert actual[doc_id].ids == ids
        assert actual[doc_id].decoded == reference.decode(
            ids, skip_special_tokens=False
        )
        assert decoded[doc_id].text == actual[doc_id].decoded
    assert codec.encode(documents(spark, [])).count() == 0

    rows = [(1, None), (2, [70, None, -1, 10**6, 71])]
    invalid_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    assert dict(codec.decode(invalid_df).collect()) == {
        1: "",
        2: reference.decode([70, 71]),
    }


@pytest.mark.parametrize("seed", range(20))
def test_pair_is_compatible_iff_merging_produces_it(seed):
    rng = random.Random(seed)
    rules = []
    expansions = [(0,), (1,)]
    while len(rules) < 14:
        left, right = rng.choices(range(len(expansions)), k=2)
        if expansions[left] + expansions[right] not in expansions:
            rules.append((left, right, len(expansions)))
            expansions.append(expansions[left] + expansions[right])
    merges = MergeRules(rules, len(expansions))

    def apply_merges(symbols):
        symbols = list(symbols)
        for left, right, result in rules:
            for i in range(len(symbols)):
                if symbols[i : i + 2] == [left, right]:
                    symbols[i : i + 2] = [result]
        return symbols

    reachable = [
        token
        for token, expansion in enumerate(expansions)
        if apply_merges(expansion) == [token]
    ]
    pairs = list(product(reachable, repeat=2))
    expected = [apply_merges(expansions[a] + expansions[b]) == [a, b] for a, b in pairs]
    assert merges.compatible(*np.array(pairs).T).tolist() == expected

    words = list(product([0, 1], repeat=7))
    symbols = np.array(words).ravel()
    lengths = np.full(len(words), 7)
    tokens = [token for word in words for token in apply_merges(word)]
    assert merges.encode(symbols, lengths)[0].tolist() == tokens
    assert [
        x
        for x in merges.merge_exactly(symbols, lengths_to_parent_indices(lengths))
        if x >= 0
    ] == tokens


def test_rejects_unsupported_tokenizer(path):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.add_special_tokens(["two words"])
    with pytest.raises(ValueError, match="supported"):
        Vocabulary(tokenizer.to_str())
