"""Sets of 64-bit hashes as a bit map of fixed size, small enough to send to every task.

A hash that is in the set is always found. Others may be found too, the more of them the
fuller the map, so a map may only save work and never decide a result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 16 MiB, whatever the number of hashes.
MAP_BITS = 27


#: Bits of a hash that are enough to look for what may go into a map; shorter rows are shuffled faster.
SHORT_BITS = 40


def shortened(name: str) -> Column:
    """The upper ``SHORT_BITS`` of a 64-bit hash as a small number."""
    return F.shiftrightunsigned(name, 64 - SHORT_BITS)


def lengthened(name: str) -> Column:
    """A shortened hash in its old place, as ``bit_map`` takes it."""
    return F.shiftleft(name, 64 - SHORT_BITS)


def bit_map(hashes: DataFrame) -> np.ndarray:
    """The map of a one-column table of hashes; Spark puts it together."""
    place = F.shiftrightunsigned(hashes.columns[0], 64 - MAP_BITS)
    cells = hashes.select(F.shiftright(place, 6).alias("cell"), (place % 64).cast("int").alias("bit"))
    found = cells.groupBy("cell").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    bits = np.zeros(1 << MAP_BITS - 6, np.uint64)
    bits[found["cell"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of some hashes (``uint64``) the map may hold."""
    place = hashes >> np.uint64(64 - MAP_BITS)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
