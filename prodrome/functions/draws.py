"""Deterministic sampling based on a hash of a key and a seed.

``rand()`` and ``sample()`` depend on row order, so a task retry or a different partitioning
would sample different patients. Hashing the key makes the result independent of row order.
"""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53
# CDF of Poisson(1), truncated where it approaches 1 at double precision.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(17)))


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1) per key. Different seeds or salts give independent samples."""
    key_hash = F.xxhash64(F.lit(f"{salt}/{seed}"), *keys)
    return F.shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )


def uniform_to_poisson(col_name: str) -> Column:
    """Convert a column of uniform samples to Poisson(1) counts using the inverse CDF."""
    when_clauses = " ".join(
        f"WHEN `{col_name}` < {cdf}D THEN {count}"
        for count, cdf in enumerate(_POISSON_CDF)
    )
    return F.expr(f"CASE {when_clauses} ELSE {len(_POISSON_CDF)} END")
