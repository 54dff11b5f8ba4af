"""Direction-free keys for country pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_pair(left: Column | str, right: Column | str) -> tuple[Column, Column]:
    """Return ``(key_a, key_b)``: the lesser and greater of two codes.

    Comparison is by code point of the stored text: case-sensitive, no
    trimming; a self-pair gives the same code twice. When either code is NULL
    both keys are NULL, so a lone code never turns into a self-pair (``least``
    and ``greatest`` on their own would skip the NULL).
    """
    a, b = _col(left), _col(right)
    both = a.isNotNull() & b.isNotNull()
    return F.when(both, F.least(a, b)), F.when(both, F.greatest(a, b))


def pair_key(left: Column | str, right: Column | str, sep: str = "-") -> Column:
    """Text key ``lesser-greater``; NULL when either code is NULL."""
    key_a, key_b = canonical_pair(left, right)
    return F.concat(key_a, F.lit(sep), key_b)
