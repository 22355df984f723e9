"""Array helpers: tails, heads and padding that never index past the ends."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tail(a, n) -> Column:
    """The last ``n`` elements (all of a shorter array)."""
    a = _c(a)
    n = F.lit(n) if isinstance(n, int) else n
    return F.slice(a, F.greatest(F.size(a) - n + F.lit(1), F.lit(1)), F.greatest(n, F.lit(0)))


def head(a, n) -> Column:
    a = _c(a)
    n = F.lit(n) if isinstance(n, int) else n
    return F.slice(a, 1, F.greatest(n, F.lit(0)))


def pad_left(a, n: int, value) -> Column:
    """Left-pad to ``n`` with ``value``; the array must hold at most ``n`` elements."""
    a = _c(a)
    fill = F.array_repeat(value, F.greatest(F.lit(n) - F.size(a), F.lit(0)))
    return F.concat(fill, a)


def pad_right(a, n: int, value) -> Column:
    a = _c(a)
    fill = F.array_repeat(value, F.greatest(F.lit(n) - F.size(a), F.lit(0)))
    return F.concat(a, fill)


def fit_pre(a, n: int, value) -> Column:
    """Keep the last ``n`` and left-pad to ``n``."""
    return pad_left(tail(a, n), n, value)


def fit_post(a, n: int, value) -> Column:
    """Keep the first ``n`` and right-pad to ``n``."""
    return pad_right(head(a, n), n, value)


def or_empty(a, element_type: str) -> Column:
    return F.coalesce(_c(a), F.array().cast(f"array<{element_type}>"))
