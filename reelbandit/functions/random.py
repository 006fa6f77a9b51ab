"""A seeded, partition-independent uniform draw.

``rand(seed)`` depends on how rows are laid out in partitions, so a re-run on
another cluster shape gives other numbers.  Every sampled operator instead
hashes an explicit key: ``u(key) = (h + 0.5) / 2**32`` where ``h`` is the first
eight hex digits of ``md5("seed:part1:part2:...")`` read as an unsigned
integer.  The value lies strictly inside (0, 1), so ``ln(u)`` and
``ln(-ln(u))`` are always finite.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296.0


def _part(p) -> Column:
    if isinstance(p, Column):
        return p.cast("string")
    return F.lit(str(p))


def hash_key(seed, *parts) -> Column:
    """The text ``seed:part1:part2...`` with numbers written in decimal."""
    return F.concat_ws(":", F.lit(str(seed)), *[_part(p) for p in parts])


def seeded_uniform(seed, *parts) -> Column:
    """Uniform in (0, 1) determined by ``seed`` and the key parts alone."""
    h = F.conv(F.substring(F.md5(hash_key(seed, *parts)), 1, 8), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(_TWO_32)


def gumbel(u: Column) -> Column:
    """Standard Gumbel noise ``-ln(-ln(u))`` from a uniform draw."""
    return -F.log(-F.log(u))


def python_uniform(seed, *parts) -> float:
    """The same draw computed in Python, for tests and small driver-side checks."""
    import hashlib

    key = ":".join([str(seed)] + [str(p) for p in parts])
    h = int(hashlib.md5(key.encode("utf-8")).hexdigest()[:8], 16)
    return (h + 0.5) / _TWO_32
