"""Fixed-width vector algebra as plain column expressions.

Vectors are ``array<float|double>`` columns of a known width. Each helper is
unrolled over the width, so it compiles into whole-stage code instead of
running an interpreted array lambda per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elem(v, i: int) -> Column:
    """Element ``i`` (0-based) as a double; null when out of range."""
    return F.get(col_of(v), i).cast("double")


def zeros(dim: int, dtype: str = "double") -> Column:
    return F.array_repeat(F.lit(0.0).cast(dtype), dim)


def dot(a, b, dim: int) -> Column:
    terms = [elem(a, i) * elem(b, i) for i in range(dim)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def add(vs: Sequence, dim: int) -> Column:
    return F.array(*[_sum([elem(v, i) for v in vs]) for i in range(dim)])


def mul(a, b, dim: int) -> Column:
    return F.array(*[elem(a, i) * elem(b, i) for i in range(dim)])


def sub(a, b, dim: int) -> Column:
    return F.array(*[elem(a, i) - elem(b, i) for i in range(dim)])


def scale(v, s, dim: int) -> Column:
    s = col_of(s)
    return F.array(*[elem(v, i) * s for i in range(dim)])


def as_double(v, dim: int) -> Column:
    return F.array(*[elem(v, i) for i in range(dim)])


def or_zeros(v, dim: int, dtype: str = "float") -> Column:
    """The vector, or ``dim`` zeros when it is null."""
    return F.coalesce(col_of(v), zeros(dim, dtype))


def _sum(cols: Sequence[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out + c
    return out


def sum_agg(v, dim: int) -> list[Column]:
    """Aggregate expressions summing each dimension of ``v`` (nulls skipped)."""
    return [F.sum(elem(v, i)) for i in range(dim)]


def sigmoid(x) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col_of(x)))
