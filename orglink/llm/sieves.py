"""Sieves: small bitmaps that hold back most rows a join would drop, before they are shuffled."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of a sieve, whatever the corpus: 4 MB.  More keys than bits let more rows pass and lose none.
SIEVE_BITS = 1 << 25
# Bits in one value of Spark's bitmap functions.
_PART_BITS = 1 << 15


def sieve_of(keys: DataFrame, *columns: str) -> np.ndarray:
    """A sieve that lets the rows of ``keys`` pass, by long ``columns`` of which the first is a hash."""
    key = F.col(columns[0])
    for column in columns[1:]:
        key = key.bitwiseXOR(F.col(column))
    # Spark counts these bits from 1.
    bit = key.bitwiseAND(F.lit(SIEVE_BITS - 1)) + 1
    parts = keys.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    sieve = np.zeros((SIEVE_BITS // _PART_BITS, _PART_BITS // 8), dtype=np.uint8)
    for row in parts.collect():
        sieve[row.part - 1] = np.frombuffer(row.bits, dtype=np.uint8)
    return sieve.ravel()


def passes(sieve: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """Which rows pass, by the columns that the sieve was made of."""
    bit = np.bitwise_xor.reduce(columns) & (SIEVE_BITS - 1)
    return (sieve[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def sifted(sieve: np.ndarray, *columns: str) -> Callable:
    """For ``mapInArrow``: the rows that pass."""

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(sieve, *(batch[c].to_numpy() for c in columns))))

    return sift
