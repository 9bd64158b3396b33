"""A fixed-size set of hashed values, to thin out rows before a join."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the set: 4 MB, whatever the number of values.
BITS = 25


def members_maybe(values: DataFrame, column: str) -> Callable[[np.ndarray], np.ndarray]:
    """A function for workers that says which 64-bit hashes may be in a long
    column of hashes: true for all that are, and for few others while the
    column has far fewer values than the set has bits.

    Tasks combine the set as words of 64 bits, so at most 2 ** (BITS - 6) rows
    reach the driver and 4 MB are broadcast.  The lowest bits of a hash are its
    place, as the highest are uneven where hashes were picked for being small.
    The join that follows decides; a full set only saves it nothing.
    """
    bit = F.col(column).bitwiseAND(F.lit((1 << BITS) - 1))
    one = F.expr("shiftleft(1L, cast(bit & 63 as int))")
    words = values.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word")) \
        .agg(F.bit_or(one).alias("bits"))
    packed = np.zeros(1 << (BITS - 6), "i8")
    for word, bits in words.toLocalIterator():
        packed[word] = bits
    shared = values.sparkSession.sparkContext.broadcast(packed)

    def maybe(found: np.ndarray) -> np.ndarray:
        at = found.view("u8") & np.uint64((1 << BITS) - 1)
        word = shared.value.view("u8")[(at >> np.uint64(6)).astype("i8")]
        return (word >> (at & np.uint64(63))) & np.uint64(1) > 0
    return maybe
