"""Scalar column expressions. All stay inside whole-stage codegen (no UDFs)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: str | Column) -> Column:
    """NaN becomes NULL, so every aggregate skips it like pandas does."""
    c = _c(col)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def finite_or_null(col: str | Column) -> Column:
    """Infinity and NaN become NULL."""
    c = _c(col)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(c)


def replace_exact(col: str | Column, mapping: Mapping[str, str]) -> Column:
    """Whole-value, case-sensitive replacement; other values and NULL pass through."""
    c = _c(col)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), c)


def ordinal(col: str | Column, levels: Sequence[str]) -> Column:
    """Position of the value in ``levels``; unlisted values and NULL give NULL."""
    c = _c(col)
    pairs = []
    for i, level in enumerate(levels):
        pairs += [F.lit(level), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), c).cast("int")


def flag(col: str | Column, value: str) -> Column:
    """1 when the column equals ``value``, else 0 (NULL gives 0)."""
    return _c(col).eqNullSafe(F.lit(value)).cast("int")


def age(col: str | Column, as_of: int) -> Column:
    return (F.lit(as_of) - _c(col)).cast("int")


def prefix(col: str | Column, n: int = 2) -> Column:
    return F.substring(_c(col), 1, n)


def safe_ratio(num: str | Column, den: str | Column, eps: float = 0.0) -> Column:
    """``num / (den + eps)``; a zero denominator gives NULL instead of an error."""
    return F.try_divide(_c(num), _c(den) + F.lit(eps))


def cross_category(cols: Sequence[str | Column], sep: str = "_") -> Column:
    """Joins categories into one key; a NULL part is written as the text 'nan'."""
    return F.concat_ws(sep, *[F.coalesce(_c(c).cast("string"), F.lit("nan")) for c in cols])
