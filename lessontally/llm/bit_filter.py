"""A fixed-size Bloom filter that lets a scan drop rows with no match on the other side of a join.

It allows false positives but no false negatives, and accepts almost every hash once saturated.
It is only an optimization and must be followed by an exact join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2 ** 27 bits (16 MB). This bounds the data collected and broadcast, regardless of input size.
_NUM_BITS = 1 << 27


class BitFilter:
    """A single-hash Bloom filter, indexed by the low bits of a column of 64-bit hashes."""

    def __init__(self, df: DataFrame, hashes: Column) -> None:
        slots = df.select(F.pmod(hashes, F.lit(_NUM_BITS)).cast("int").alias("slot"))
        slots_by_word = slots.groupBy(F.shiftright("slot", 6).alias("cell"))
        nonzero_words = slots_by_word.agg(
            F.expr("bit_or(shiftleft(1L, slot & 63))").alias("bits")
        ).toArrow()
        bits = np.zeros(_NUM_BITS >> 6, np.int64)
        bits[nonzero_words["cell"].to_numpy()] = nonzero_words["bits"].to_numpy()
        self._bits = df.sparkSession.sparkContext.broadcast(bits)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether each hash might be in the filter. Intended for use on executors."""
        slots = hashes.view(np.int64) & _NUM_BITS - 1
        return (self._bits.value[slots >> 6] >> (slots & 63) & 1).astype(bool)

    def condition(self, hashes: Column) -> Column:
        """Return a predicate that applies ``passes`` to a column of non-null hashes."""

        def might_contain(values: pa.Array) -> pa.Array:
            return pa.array(self.passes(values.to_numpy()))

        return F.arrow_udf(might_contain, "boolean")(hashes)
