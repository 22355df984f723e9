"""Cleaning functions for raw log columns, written as Spark column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickframe.functions.arrays import tail


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def binarize(c, positive: int = 2) -> Column:
    """1.0 where the raw label code equals ``positive``, else 0.0 (null too)."""
    return F.when(_c(c) == F.lit(positive), F.lit(1.0)).otherwise(F.lit(0.0))


def finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (x != F.lit(float("inf"))) & (x != F.lit(float("-inf")))


def clean_id(c, dtype: T.DataType) -> Column:
    """Integer id as decimal text; null, NaN, infinite or unparsable gives '0'.

    Integer columns are cast directly, so 64-bit ids keep every digit.
    """
    c = _c(c)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.coalesce(c.cast("string"), F.lit("0"))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(finite(c), (c).try_cast("long").cast("string")).otherwise(F.lit("0"))
    as_long = F.try_cast(F.trim(c.cast("string")), "long")
    as_double = F.try_cast(F.trim(c.cast("string")), "double")
    return F.coalesce(as_long.cast("string"),
                      F.when(finite(as_double), (as_double).try_cast("long").cast("string")),
                      F.lit("0"))


def clean_id_list(c, max_len: int = 50, sep: str = "^") -> Column:
    """Null elements become 0, the last ``max_len`` are kept and joined with ``sep``.

    A null or empty list gives ''.
    """
    fixed = F.transform(_c(c), lambda x: F.coalesce(x, F.lit(0)).cast("string"))
    return F.coalesce(F.array_join(tail(fixed, max_len), sep), F.lit(""))


def clean_float(x: Column) -> Column:
    return F.when(finite(x), x).otherwise(F.lit(0.0).cast("float"))


def clean_floats(c, max_len: int | None = None, pad_dim: int | None = None) -> Column:
    """Null, NaN and infinite elements become 0.0.

    With ``max_len`` the last ``max_len`` are kept (null or empty gives []);
    with ``pad_dim`` the list is right-padded with 0.0 or cut to its first
    ``pad_dim`` (null or empty gives ``pad_dim`` zeros).
    """
    fixed = F.transform(_c(c), lambda x: clean_float(x).cast("float"))
    empty = F.array().cast("array<float>")
    if pad_dim is not None:
        z = F.array_repeat(F.lit(0.0).cast("float"), pad_dim)
        padded = F.slice(F.concat(F.coalesce(fixed, empty), z), 1, pad_dim)
        return F.when(F.coalesce(F.size(fixed), F.lit(0)) > 0, padded).otherwise(z)
    if max_len is not None:
        fixed = tail(fixed, max_len)
    return F.coalesce(fixed, empty)


def split_tokens(c, splitter: str = "^") -> Column:
    """Split on every separator, keeping empty pieces; null and '' give []."""
    c = _c(c)
    pieces = F.split(c, re.escape(splitter), -1)
    return F.when(c.isNull() | (c == F.lit("")), F.array().cast("array<string>")).otherwise(pieces)


def list_tokens(c) -> Column:
    """List elements as decimal text, null elements as ''; a null list gives []."""
    toks = F.transform(_c(c), lambda x: F.coalesce(x.cast("string"), F.lit("")))
    return F.coalesce(toks, F.array().cast("array<string>"))


def as_tokens(c, dtype: T.DataType, splitter: str = "^") -> Column:
    """One token-list form for delimited strings and for lists."""
    if isinstance(dtype, T.ArrayType):
        return list_tokens(c)
    return split_tokens(c, splitter)


def fill_value(dtype: T.DataType):
    """Default fill for a column type: '' for strings, 0 for integers, 0.0 for floats."""
    if isinstance(dtype, T.StringType):
        return ""
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return 0
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return 0.0
    return None
