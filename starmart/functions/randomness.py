"""Seeded randomness derived from row keys.

``rand()`` depends on how rows are split into partitions, so a rerun on other input files
can pick other rows.  Here every draw is a hash of the seed and the row's key: the same seed
and key give the same number wherever the row lands, and another seed gives another number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BITS = 1 << 53


def uniform(seed: int, *keys: Column | str, stream: str = "") -> Column:
    """A uniform double on [0, 1) from (seed, stream, key columns).

    ``stream`` separates independent draws on the same rows, such as one per column.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(stream), *cols)
    return F.pmod(h, F.lit(_BITS)).cast("double") / F.lit(float(_BITS))
