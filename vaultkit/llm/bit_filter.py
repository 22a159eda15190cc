"""A bit set of hashed keys that tells which rows need to travel.

Rows whose key is in the set always pass; others pass by chance, which costs time but changes no result. The set has about sixteen
bits per key, and never more than MOST_BITS, so it is safe to broadcast. Beyond that more rows pass for nothing.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BITS = 1 << 28
_PART = 1 << 15


def build_filter(keys: DataFrame, column: str) -> np.ndarray:
    """Bits of the low part of (key xor key >> 29), as bytes."""
    bits = min(MOST_BITS, max(_PART, 1 << (16 * keys.count()).bit_length()))
    key = F.col(column)
    place = key.bitwiseXOR(F.shiftrightunsigned(key, 29)).bitwiseAND(bits - 1)
    parts = (keys.groupBy(F.shiftright(place, 15).alias("part"))
             .agg(F.bitmap_construct_agg(place.bitwiseAND(_PART - 1)).alias("bits")).collect())
    found = np.zeros((bits // _PART, _PART // 8), np.uint8)
    for part in parts:
        found[part["part"]] = np.frombuffer(part["bits"], np.uint8)
    return found.ravel()


def in_filter(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    keys = keys.view(np.uint64)
    place = (keys ^ (keys >> np.uint64(29))) & np.uint64(len(bits) * 8 - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
