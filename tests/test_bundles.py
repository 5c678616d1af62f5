"""Test that bundle serialization and compression are lossless."""

import subprocess
import sys

import numpy as np
import pytest
from starlode.operators.bundles import (
    pack_bundles,
    opened,
    decompress_byte_planes,
    compress_byte_planes,
)


@pytest.mark.parametrize("n_values", [0, 1, 5000])
def test_float_compression_is_lossless_and_never_increases_size(n_values):
    values = [
        np.nan,
        -0.0,
        np.inf,
        1e-45,
        *np.random.default_rng(0).normal(size=n_values),
    ]
    data = np.array(values[:n_values], np.float32).tobytes()
    compressed = compress_byte_planes(data, 4)
    assert (
        len(compressed) <= len(data)
        and decompress_byte_planes(compressed, len(data), 4) == data
    )


def test_bundles_preserve_rows_and_block_assignments(spark):
    df = spark.range(3000).selectExpr(
        "id",
        "if(id % 7 = 0, NULL, concat('é', id)) AS name",
        "struct(id / 3 AS third) AS part",
    )
    df = df.selectExpr("*", "int(id % 5) AS block")
    bundles = [bundle.asDict() for bundle in pack_bundles(df, 3).collect()]
    actual = [
        (row, bundle["block"])
        for bundle in bundles
        for row in opened(bundle).to_pylist()
    ]
    actual.sort(key=lambda pair: pair[0]["id"])
    assert actual == [(row.asDict(True), row.block) for row in df.collect()]


def test_bundles_use_under_ten_bytes_per_rating(spark):
    id_exprs = (f"pmod(xxhash64(id, {seed}), 1000000) AS id{seed}" for seed in range(2))
    columns = *id_exprs, "id % 5D AS rating", "int(id % 4) AS block"
    df = spark.range(100_000, numPartitions=2).selectExpr(*columns)
    assert (
        pack_bundles(df, 4).selectExpr("sum(length(content))").first()[0] < 10 * 100_000
    )
