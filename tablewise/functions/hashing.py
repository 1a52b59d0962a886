"""Seeded, partition-independent randomness.

Spark's ``rand``/``randomSplit``/``sampleBy`` draw from a per-partition
generator, so the same seed picks different rows when the input is split
differently.  Here a row's random number is a hash of the seed and the row's
own values, so the choice depends on nothing else: reruns, repartitioning and
executor loss cannot change it.

``u = int(first 8 hex digits of md5("seed:v1:v2:...")) / 2**32`` lies in
[0, 1).  The same number is easy to state in SQL engines that have ``md5``.
Nulls are rendered as ``\\N`` so that a null and an empty string differ.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NULL_TOKEN = "\\N"
_TWO_32 = 4294967296.0


def _rendered(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(_NULL_TOKEN))


def uniform(seed: int, *cols: Column | str) -> Column:
    """A number in [0, 1) that is a function of ``seed`` and the given values only."""
    if not cols:
        raise ValueError("uniform() needs at least one key column")
    text = F.concat_ws(":", F.lit(str(int(seed))), *[_rendered(c) for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(_TWO_32)


def uniform_bucket(seed: int, buckets: int, *cols: Column | str) -> Column:
    """A bucket from 1 to ``buckets``, uniform over rows, from the same hash."""
    return (F.floor(uniform(seed, *cols) * F.lit(buckets)) + F.lit(1)).cast("int")


def micros(c: Column | str) -> Column:
    """Canonical integer rendering of a timestamp (microseconds since the epoch)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.unix_micros(col)


def millionths(c: Column | str) -> Column:
    """Canonical integer rendering of a double (value times 10**6, rounded)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col * F.lit(1000000.0)).cast("bigint")
