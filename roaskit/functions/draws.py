"""Seeded random draws that do not depend on partitioning.

A draw is a hash of (seed, purpose, row key): the same seed and rows give the
same values on any cluster and any number of partitions, and a task retried
after an executor loss draws the same values again. ``F.rand(seed)`` does not
have these properties, since it depends on the partition a row lands in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def uniform(seed: int, purpose: str, *key: Column) -> Column:
    """A uniform double in [0, 1) from the top 53 bits of a 64-bit hash of seed, purpose and key."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *key)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def uniform_int(seed: int, purpose: str, low: int, high: int, *key: Column) -> Column:
    """A uniform integer in [low, high] (both included)."""
    span = high - low + 1
    return (F.floor(uniform(seed, purpose, *key) * span) + low).cast("long")


def uniform_cents(seed: int, purpose: str, low: float, high: float, *key: Column) -> Column:
    """A uniform amount over whole cents in [low, high]."""
    lo, hi = int(round(low * 100)), int(round(high * 100))
    return uniform_int(seed, purpose, lo, hi, *key).cast("double") / 100.0


def hex_id(seed: int, purpose: str, *key: Column) -> Column:
    """32 hex digits shaped as a version-4 UUID."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), *[k.cast("string") for k in key]))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(F.lit("a"), F.substring(h, 18, 3)), F.substring(h, 21, 12),
    )
