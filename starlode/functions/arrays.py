"""Arrow array helpers for tasks, pickled by value so executors do not need this package."""

import sys
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])


def numbered(ids: pa.Array) -> np.ndarray:
    """Factorize ids into zero-based integer codes, in order of first appearance.

    Nested types are handled separately because Arrow can only hash flat types.
    """
    if pa.types.is_struct(ids.type):
        field_codes = map(numbered, ids.flatten())
        return reduce(
            lambda acc, codes: pd.factorize(acc * len(ids) + codes)[0], field_codes
        )
    if pa.types.is_nested(ids.type):
        ids = pa.array(map(repr, ids.to_pylist()), pa.string())
    return ids.dictionary_encode("encode").indices.to_numpy().astype(np.int64)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build a list array from flattened values and list lengths. Empty lists become null."""
    offsets = pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
    return pa.ListArray.from_arrays(offsets, values, mask=pa.array(lengths == 0))
