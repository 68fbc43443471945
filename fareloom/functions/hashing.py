"""Seeded pseudo-random draws that depend only on a row's values, so a retried task draws the same again."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, shiftrightunsigned, xxhash64

from fareloom.functions.numeric import quoted

SEED = 42


def key_bucket(key: str, buckets: int, seed: int) -> Column:
    """The first eight hex digits of the MD5 of `seed:key`, modulo `buckets`; null for a null key.

    MD5 lets any other system reproduce the assignment.
    """
    return expr(
        f"int(bigint(conv(left(md5('{seed:d}:' || {quoted(key)}), 8), 16, 10)) % {buckets:d})"
    )


def random_bits(seed: int | str, *names: str) -> Column:
    """A 64-bit draw determined by the seed and the named values.

    `xxhash64` skips nulls, so their positions are hashed as well: (null, 5) and (5, null) draw differently.
    """
    values = ", ".join(f"{quoted(name)}, isnull({quoted(name)})" for name in names)
    return xxhash64(lit(str(seed)), expr(f"struct({values})"))


def random_fraction(seed: int | str, *names: str) -> Column:
    """A draw from [0, 1) determined by the seed and the named values."""
    return shiftrightunsigned(random_bits(seed, *names), 11) / float(2**53)
