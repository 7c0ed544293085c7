"""Deterministic pseudo-randomness that does not depend on partitioning.

``rand(seed)`` changes with the partition layout, so draws are taken from
an MD5 of the seed and the row key instead: the same seed and key give the
same number on any cluster shape.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(16**13)


def uniform(seed: Column | str | int, *keys: Column) -> Column:
    """A number in (0, 1) from the first 13 hex digits of md5('seed:key...')."""
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    text = F.concat_ws(":", seed_col.cast("string"), *[k.cast("string") for k in keys])
    digits = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("double")
    return (digits + F.lit(0.5)) / F.lit(_SCALE)


def md5_mod(text: Column, modulus: int) -> Column:
    """int(md5(text), 16) % modulus, folded digit by digit so it never overflows."""
    digits = F.split(F.md5(text), "")
    return F.aggregate(
        F.filter(digits, lambda d: d != F.lit("")),
        F.lit(0).cast("bigint"),
        lambda acc, d: (acc * 16 + F.conv(d, 16, 10).cast("bigint")) % modulus,
    ).cast("int")
