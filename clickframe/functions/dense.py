"""Float-list features: NaN padding with masks, right alignment of paired lists
and log-compressed summary statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickframe.functions.arrays import pad_left, tail


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dense_pad(values, max_len: int) -> tuple[Column, Column]:
    """Keep the last ``max_len`` values and left-pad with NaN; mask is true where not NaN.

    A null or empty list gives ``max_len`` NaN. NaN inside the data is masked
    too; infinite values stay unmasked.
    """
    v = F.coalesce(_c(values), F.array().cast("array<float>"))
    padded = pad_left(tail(v, max_len), max_len, F.lit(float("nan")).cast("float"))
    mask = F.transform(padded, lambda x: ~F.isnan(x) & x.isNotNull())
    return padded, mask


def paired_align(ids, values) -> tuple[Column, Column, Column]:
    """Right-align an id list and its value list to the shorter length.

    Null counts as empty. Returns (ids, values, length gap before alignment).
    """
    i = F.coalesce(_c(ids), F.array().cast("array<bigint>"))
    v = F.coalesce(_c(values), F.array().cast("array<float>"))
    k = F.least(F.size(i), F.size(v))
    return tail(i, k), tail(v, k), (F.size(i) - F.size(v)).cast("int")


def signed_log1p(x: Column) -> Column:
    return F.signum(x) * F.log1p(F.abs(x))


def dense_stats(values) -> tuple[Column, Column, Column]:
    """With v = sign(x) ln(1 + |x|): mean of valid v (0 if none), v of the last
    element (0 if missing, NaN or null) and ln(1 + valid count)."""
    vals = F.transform(_c(values), lambda x: x.cast("double"))
    valid = F.filter(vals, lambda x: x.isNotNull() & ~F.isnan(x))
    n_valid = F.coalesce(F.size(valid), F.lit(0))
    total = F.aggregate(F.transform(valid, signed_log1p), F.lit(0.0), lambda acc, x: acc + x)
    mean_v = F.when(n_valid > 0, total / n_valid).otherwise(F.lit(0.0))
    last = F.when(F.coalesce(F.size(vals), F.lit(0)) > 0, F.element_at(vals, -1))
    last_v = F.when(last.isNotNull() & ~F.isnan(last), signed_log1p(last)).otherwise(F.lit(0.0))
    return mean_v, last_v, F.log1p(n_valid.cast("double"))
