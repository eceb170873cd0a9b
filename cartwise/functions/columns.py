"""Column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``numerator / denominator`` as a double; NULL when either part is NULL or the divisor is 0."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def seeded_hash32(key: ColumnOrName, seed: int | str) -> Column:
    """First 8 hex digits of ``md5('<seed>:<key>')`` as an unsigned 32-bit number.

    The value depends only on the key and the seed, never on partitioning or
    row order, and any engine with MD5 reproduces it.
    """
    text = F.concat(F.lit(f"{seed}:"), col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def hash_fraction_below(key: ColumnOrName, seed: int | str, fraction: float) -> Column:
    """True for keys whose seeded hash falls below ``fraction`` of the 32-bit range."""
    return seeded_hash32(key, seed) < F.lit(fraction * 2**32)


def clean_text(c: ColumnOrName) -> Column:
    """Trim white space (Unicode's included), collapse inner runs to one space; NULL when nothing is left."""
    collapsed = F.trim(F.regexp_replace(col(c), r"(?U)\s+", " "))
    return F.when(F.length(collapsed) > 0, collapsed)
