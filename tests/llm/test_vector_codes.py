"""Test product quantization against a reference using Python's arbitrary-precision integers."""

import math
import random

import numpy as np
import pytest
from pyspark.errors import PythonException

from starlode.llm.limbs import exact_matmul, max_limb_bits, split
from starlode.llm.queries import vector_codes
from starlode.llm.queries_sql import VECTOR_CODES
from starlode.llm.vector_codes import ProductQuantizer, Quantization, with_group_errors
from tests.helpers import sort_rows, collect_sorted, table
from tests.llm.corpora import run_corpus_sql
from tests.plan_audit import run_with_plan_audit
from tests.sql_check import assert_same_table

SMALL_QUANTIZATION = Quantization(n_parts=2, n_entries=5, n_rounds=2)
INVALID_VECTORS = [None, [1.0, None, 0.0], [math.nan] * 6, [0.0, -math.inf], [math.inf]]


def embeddings(spark, rows):
    df = table(spark, "vec_id bigint, embedding array<double>, label int", rows)
    return df.repartition(3).selectExpr(
        "*", "1 AS code", "2 AS error", "3 AS cell", "4 AS n"
    )


def reference_quantize(rows, settings, width):
    """Return the fitted codebooks and a ``(vec_id, label, code, error)`` tuple for each row."""
    subvector_dim = width // settings.n_parts

    def to_subvectors(vector):
        padded = [math.floor(settings.scale * x) for x in vector] + [0] * width
        return [
            padded[start : start + subvector_dim]
            for start in range(0, width, subvector_dim)
        ]

    def find_nearest_centroid(subvector, codebook):
        return min(
            (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), i)
            for i, centroid in enumerate(codebook)
        )

    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    vectors = [to_subvectors(vector) for _, vector, _ in rows]
    codebooks = [list(subvectors[: settings.n_entries]) for subvectors in zip(*vectors)]
    for codebook, subvectors in zip(codebooks, zip(*vectors)):
        for _ in range(settings.n_rounds):
            assignments = [
                find_nearest_centroid(subvector, codebook)[1]
                for subvector in subvectors
            ]
            for centroid_id in set(assignments):
                cluster = [
                    subvector
                    for subvector, i in zip(subvectors, assignments)
                    if i == centroid_id
                ]
                codebook[centroid_id] = [
                    sum(column) // len(cluster) for column in zip(*cluster)
                ]
    encoded = [
        zip(*map(find_nearest_centroid, subvectors, codebooks))
        for subvectors in vectors
    ]
    return codebooks, [
        (row[0], row[2], bytes(indices), sum(distances))
        for row, (distances, indices) in zip(rows, encoded)
    ]


@pytest.mark.parametrize(
    "bits, n", [((3, 3), 8), ((29, 29), 8), ((52, 1), 1000), ((62, 0), 1)]
)
def test_matmul_is_exact_beyond_double_precision(bits, n):
    rng = np.random.default_rng(51)
    left = rng.integers(-(2 ** bits[0]), 2 ** bits[0], (2, 30, n), endpoint=True)
    right = rng.integers(-(2 ** bits[1]), 2 ** bits[1], (2, n, 7), endpoint=True)
    assert exact_matmul(left, right).tolist() == (left.astype(object) @ right).tolist()


def test_limbs_keep_sums_exact_and_reconstruct_values():
    values = np.array([0, -1, 2**25, -(2**25), 2**50 - 1, 2**63 - 1, -(2**63)])
    for n_addends in (1, 8, 10_000):
        width = max_limb_bits(n_addends)
        limbs = [limb.astype(np.int64).astype(object) for limb in split(values, width)]
        assert n_addends * max(abs(limb).max() for limb in limbs) ** 2 < 2**53
        assert (
            sum(limb << width * i for i, limb in enumerate(limbs)).tolist()
            == values.tolist()
        )


def test_nearest_centroid_is_exact_beyond_double_precision():
    large_value = 2**29
    codebooks = np.array([[[large_value, 2], [large_value, 1], [large_value, -1]]])
    indices, distances = ProductQuantizer(SMALL_QUANTIZATION, codebooks).nearest(
        np.array([[[-large_value, 0]]])
    )
    assert (indices.item(), distances.item()) == (1, 4 * large_value**2 + 1)


@pytest.mark.parametrize("spread", [0.001, 100_000])
def test_codes_match_python_reference(strained, spread):
    rng = random.Random(52)
    vectors = [[rng.uniform(-spread, spread) for _ in range(5)] for _ in range(120)]
    vectors = [vectors[0], *vectors, *[vectors[7]] * 60, [], [spread]]
    rows = [
        (i * 2**33 - 5, vector, rng.choice([None, 1, 1, 1, 2]))
        for i, vector in enumerate(vectors)
    ]
    rows += [rows[9], (None, vectors[3], 3), (rows[2][0], vectors[50], 3)]
    expected_codebooks, expected = reference_quantize(rows, SMALL_QUANTIZATION, width=6)

    input_df = embeddings(
        strained, [*rows, *((-9, vector, 1) for vector in INVALID_VECTORS)][::-1]
    )
    quantizer = ProductQuantizer.fit(input_df, SMALL_QUANTIZATION)
    assert quantizer.codebooks.tolist() == expected_codebooks
    result_df = with_group_errors(quantizer.encode(input_df, ["label"]), "label")
    group_errors = [
        sum(other[3] for other in expected if other[1] == row[1]) for row in expected
    ]
    assert collect_sorted(result_df) == sort_rows(
        (*row, error) for row, error in zip(expected, group_errors)
    )


def test_round_trip_is_lossless_with_fewer_vectors_than_centroids(spark):
    rows = [(1, [0.5, -0.25] * 2000, None), (2, [1.0, 3.0] * 2000, None)]
    quantizer = ProductQuantizer.fit(embeddings(spark, rows), SMALL_QUANTIZATION)
    assert quantizer.codebooks.shape == (2, 2, 2000)
    decoded_df = quantizer.decode(quantizer.encode(embeddings(spark, rows)))
    assert collect_sorted(decoded_df) == [row[:2] for row in rows]
    with pytest.raises(PythonException, match="lower the scale"):
        quantizer.encode(embeddings(spark, [(3, [1e30], None)])).collect()


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS])
def test_returns_no_codes_without_valid_vectors(spark, vectors):
    input_df = embeddings(spark, [(1, vector, 1) for vector in vectors])
    quantizer = ProductQuantizer.fit(input_df)
    assert quantizer.codebooks.size == 0
    assert (
        with_group_errors(quantizer.encode(input_df, ["label"]), "label").count() == 0
    )


def test_stored_embedding_codes_match_sql(spark, data_dir):
    actual = run_with_plan_audit(vector_codes, spark, data_dir).toArrow()
    assert_same_table(actual, run_corpus_sql(VECTOR_CODES, data_dir))
