"""MinHash band keys for near-duplicate search, computed with NumPy per batch.

A document is a set of 64-bit shingle digests. Its signature is the least
value of each of ``bands * rows`` seeded 64-bit mixes of the digests; each
band's ``rows`` values are folded into one key. Two documents share a band
key with probability J**rows for Jaccard similarity J. The arithmetic is
vectorised over a whole document, and Spark hands the documents over in
Arrow batches, so no Python runs per digest.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)


def _mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: a fixed, well-spread 64-bit permutation."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def band_keys_of(digests, bands: int, rows: int):
    """Band keys (as signed 64-bit ints) of one digest set; None when empty."""
    if digests is None or len(digests) == 0:
        return None
    d = np.asarray(digests, dtype=np.int64).view(np.uint64)
    seeds = _mix(np.arange(1, bands * rows + 1, dtype=np.uint64) * _GOLDEN)
    with np.errstate(over="ignore"):
        sig = _mix(d[None, :] ^ seeds[:, None]).min(axis=1).reshape(bands, rows)
        key = np.arange(1, bands + 1, dtype=np.uint64) * _GOLDEN
        for r in range(rows):
            key = _mix(key ^ sig[:, r])
    return key.view(np.int64).tolist()


@F.pandas_udf(ArrayType(LongType()))
def minhash_band_keys(digests: pd.Series, bands: pd.Series, rows: pd.Series) -> pd.Series:
    """Spark wrapper: array<bigint> digests to array<bigint> band keys."""
    return pd.Series([band_keys_of(d, int(b), int(r))
                      for d, b, r in zip(digests, bands, rows)])
