"""Join helpers that keep null keys as their own value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join where null equals null; the result keeps the left key columns once.

    Both sides are aliased, so joining two tables derived from one source is
    unambiguous. At least one key is needed.
    """
    if not keys:
        raise ValueError("join_on needs at least one key")
    lc, rc = left.columns, right.columns
    lt, rt = left.alias("_jl"), right.alias("_jr")
    cond = None
    for k in keys:
        c = F.col(f"_jl.`{k}`").eqNullSafe(F.col(f"_jr.`{k}`"))
        cond = c if cond is None else cond & c
    joined = lt.join(rt, cond, how)
    return joined.select(*[F.col(f"_jl.`{c}`") for c in lc],
                         *[F.col(f"_jr.`{c}`") for c in rc if c not in keys])
