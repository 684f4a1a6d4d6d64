"""Sets of hashed values as bitmaps of a fixed size, built by Spark and looked up with numpy.

A bitmap may hold a value that was never put in (another value with the same
hash) but never misses one that was, so it can cut a scan before an exact join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Two to this power is the number of bits: 8 MB, whatever the number of values.
BITS = 26
_PIECE = 4096


def bitmap(rows: DataFrame, position: Column, size: int) -> np.ndarray:
    """Bits at the given positions (0 up to ``size``) are set; the result has eight in each byte."""
    place = position + 1
    pieces = rows.groupBy(F.bitmap_bucket_number(place).alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros((size // (8 * _PIECE) + 1) * _PIECE, np.uint8)
    for piece, bits in pieces.collect():
        out[(piece - 1) * _PIECE : piece * _PIECE] = np.frombuffer(bits, np.uint8)
    return out


def is_set(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (bits[positions >> 3] >> (positions & 7).astype(np.uint8) & 1).astype(bool)


def hashed_bitmap(rows: DataFrame, column: str) -> np.ndarray:
    """The values of a column, by the low bits of Spark's ``xxhash64``."""
    return bitmap(rows, F.xxhash64(column).bitwiseAND(F.lit((1 << BITS) - 1)), 1 << BITS)


def has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether values with these ``xxhash64`` hashes may be in a bitmap of ``hashed_bitmap``."""
    return is_set(bits, hashes & ((1 << BITS) - 1))
