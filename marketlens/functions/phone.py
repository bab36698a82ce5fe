"""Synthetic, reproducible phone numbers ``ddd-ddd-dddd``.

Each digit comes from a seeded 64-bit hash of the record key and the digit's place,
so a key gets the same number on every run and every retry.  A hash residue r in 0..9
maps to digit 1 when r is 0 or 1 and to digit r otherwise: digit 1 has probability
0.2, digits 2 to 9 have 0.1 each, and 0 never appears.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 20170814


def _digit(key: Column, place: int, seed: int) -> Column:
    r = F.pmod(F.xxhash64(F.lit(seed), key, F.lit(place)), F.lit(10))
    return F.when(r <= 1, F.lit(1)).otherwise(r).cast("string")


def phone_number(key: Column | str, seed: int = DEFAULT_SEED) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    d = [_digit(k, i, seed) for i in range(10)]
    return F.concat(*d[0:3], F.lit("-"), *d[3:6], F.lit("-"), *d[6:10])
