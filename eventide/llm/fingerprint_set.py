"""A set of 64-bit fingerprints in a fixed amount of memory, small enough to send to every task.

It can claim to hold a fingerprint that it doesn't, but never the reverse. Its users therefore only leave out work that can't
matter: with a corpus so large that the set fills up they do more work, with the same results.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2^27 bits are 16 MB.
BITS = 27


def empty_set() -> np.ndarray:
    return np.zeros(1 << BITS - 6, np.uint64)


def collect_set(fingerprints: DataFrame) -> np.ndarray:
    """The set of all values of a one-column table of longs.

    Spark joins the bits of each cell first, so at most 2^21 cells reach the driver, however many fingerprints there are.
    """
    value = F.col(fingerprints.columns[0])
    cell = F.shiftrightunsigned(value, 64 - BITS + 6).alias("cell")
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(`{fingerprints.columns[0]}`, {64 - BITS}) & 63 AS int))")
    cells = fingerprints.select(cell, bit.alias("bit")).groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
    found = empty_set()
    found[cells["cell"].to_numpy()] = cells["bits"].to_numpy().astype(np.int64).view(np.uint64)
    return found


def joined(*sets: np.ndarray) -> np.ndarray:
    return reduce(np.bitwise_or, sets)


def holds(members: np.ndarray | Broadcast, fingerprints: np.ndarray) -> np.ndarray:
    """For each unsigned fingerprint, whether the set may hold it."""
    members = members.value if isinstance(members, Broadcast) else members
    place = fingerprints >> np.uint64(64 - BITS)
    return (members[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
