"""Test the batch helpers against plain Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starlode.llm.arrays import split_by_weight
from starlode.llm.packets import pack, unpack
from starlode.llm.words import Words
from tests.llm.corpora import split

TEXTS_STRATEGY = st.lists(st.text("ab é\n\x00 ", max_size=60), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split(text)]
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * i + "b" + "a" * (2000 - i) for i in range(2001)]
    assert len(set(Words.of(pa.array(variants)).hashes())) == len(variants)


def test_terms_ignore_case_and_punctuation():
    terms = Words.terms_of(pa.array(["“Où—est‐IL?” «x2»", "où est il x2"]))
    first, second = np.split(terms.hashes(), 2)
    assert terms.counts.tolist() == [4, 4] and (first == second).all()


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 300), st.integers(0, 2**63 - 1)), max_size=30))
def test_packets_round_trip(rows):
    columns = np.array(rows, np.int64).reshape(-1, 2).T
    packets = pack(columns, [0, len(rows) // 2])
    assert np.array_equal(unpack(packets, 2), columns)
    assert np.array_equal(unpack(packets[1:], 2), columns[:, len(rows) // 2 :])


def test_split_by_weight_preserves_rows_and_bounds_batch_weight():
    weights = np.array([3, 0, 50, 4, 4, 4, 1])
    batches = split_by_weight(weights, 10)
    assert np.array_equal(
        np.concatenate([weights[batch] for batch in batches]), weights
    )
    assert all(weights[batch][:-1].sum() < 10 for batch in batches)
