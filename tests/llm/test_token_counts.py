"""Test token counts against the ``tokenizers`` library and a naive BPE implementation."""

import os
import random
from itertools import pairwise, product
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starlode.llm.bpe import build_byte_alphabet
from starlode.llm.pre_tokens import pre_tokenize
from starlode.llm.queries import token_counts
from starlode.llm.token_counts import CountingTables, TokenCounter
from tests.helpers import sort_rows, collect_sorted, read_non_null_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, assign_doc_ids, generate_prose

FRAGMENTS = [
    *"aesT''.,!1٣ \n\t\r  　  \x85\x1c\x00éßΣ́😀漢",
    *[
        "'s",
        "'ll",
        "'re",
        "'l",
        "'S",
        "the",
        " word",
        "ing",
        "  ",
        "<|endoftext|>",
        "<|",
        "|>",
    ],
]


@pytest.fixture(scope="module")
def path():
    return Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def tables(path):
    return CountingTables.of(path.read_text())


def reference_token_counts(tokenizer, texts):
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [len(encoding.ids) for encoding in encodings]


def generate_random_texts(n):
    rng = random.Random(31)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(n)]


def test_pre_tokenize_matches_tokenizers_library(library):
    code_points = [
        *range(0x3100),
        *random.Random(32).sample(range(0xE000, 0x110000), 3000),
    ]
    texts = [
        *generate_random_texts(8000),
        *(f"a{x}1{x}!{x} {x}{x}  b'{x}" for x in map(chr, code_points)),
    ]
    char_to_byte = build_byte_alphabet()
    split = library.pre_tokenizer.pre_tokenize_str
    expected = [
        [bytes(map(char_to_byte.get, word)) for word, _ in split(text)]
        for text in texts
    ]
    pre_tokens, counts = pre_tokenize(pa.array(texts))
    assert counts.tolist() == [len(tokens) for tokens in expected]
    assert pre_tokens.to_pylist() == [token for tokens in expected for token in tokens]


def test_edge_case_counts_match_tokenizers_library(library, tables):
    rng = random.Random(33)
    texts = [*generate_random_texts(5000), "<|endof", "text|>", "it'", "s"]
    texts += [char * n for char in "a!1 \n" for n in (2, 3, 7, 33, 96, 97, 1001)]
    texts += [
        "".join(rng.choices(alphabet, k=30_000))
        for alphabet in ("ab", "etaoinshr", "漢字")
    ]
    assert tables.count(pa.array(texts)).tolist() == reference_token_counts(
        library, texts
    )


def test_single_token_words_skip_bpe_merging(tables):
    with patch.object(
        tables, "merged_lengths", wraps=tables.merged_lengths
    ) as merge_spy:
        tables.count(
            pa.array(["The cat sat on the kalomiter, the kalomiter.<|endoftext|>"])
        )
    assert merge_spy.call_args.args[0].to_pylist() == [b" kalomiter"]


def test_unreachable_vocab_entries_are_not_counted_as_single_tokens():
    merges = [
        (b"b", b"c"),
        (b"a", b"b"),
        (b"ab", b"c"),
        (b"a", b"a"),
        (b"aa", b"bc"),
        (b"x!", b"a"),
    ]
    tables = CountingTables(merges)
    assert {x for x in tables.whole.to_pylist() if len(x) > 1} == {
        b"bc",
        b"ab",
        b"aa",
        b"aabc",
    }

    def reference_bpe_count(word):
        tokens = [bytes([byte]) for byte in word.encode()]
        while candidates := [
            (merges.index(pair), i)
            for i, pair in enumerate(pairwise(tokens))
            if pair in merges
        ]:
            pos = min(candidates)[1]
            tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
        return len(tokens)

    words = ["".join(word) for n in range(7) for word in product("abc", repeat=n)]
    words += ["".join(words[start : start + 40]) for start in range(100, 1000, 100)]
    assert tables.count(pa.array(words)).tolist() == [
        reference_bpe_count(word) for word in words
    ]


def test_counts_tokens_for_every_row(spark, path, library):
    rows = assign_doc_ids(
        [*EDGE_CASE_TEXTS, generate_prose(random.Random(34), 20_000) * 10]
    )
    rows += [(None, "no id"), (5, "twice"), (5, "twice")]
    counts = reference_token_counts(library, [text for _, text in rows])
    expected = [
        (doc_id, len((text or "").encode()), n)
        for (doc_id, text), n in zip(rows, counts)
    ]
    counter = TokenCounter(spark, path.as_uri())
    assert collect_sorted(counter.count(documents(spark, rows))) == sort_rows(expected)
    assert collect_sorted(counter.count(documents(spark, []))) == []

    # These bytes are deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert collect_sorted(counter.count(invalid_utf8_df)) == [
        (1, 3, *reference_token_counts(library, ["a�b"]))
    ]


def test_stored_corpus_counts_match_tokenizers_library(spark, data_dir, library):
    doc_ids, texts = zip(*read_non_null_rows(data_dir, "documents", "doc_id", "text"))
    actual = {row.doc_id: row[2:] for row in token_counts(spark, data_dir).collect()}
    assert [actual[doc_id] for doc_id in doc_ids] == [
        (n, n > 512) for n in reference_token_counts(library, texts)
    ]


def test_rejects_tokenizer_with_normalizer(path):
    with pytest.raises(ValueError, match="without a normaliser"):
        CountingTables.of(path.with_name("word_bpe_49k.json").read_text())
