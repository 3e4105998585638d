"""Exact ranks and quantiles of groups of any size.

Spark's exact percentile and an ordered window both hold a group's distinct values in
one task, which is the fastest way as long as the whole table has few rows. Beyond
that, rows are counted by group and value, and the values of a large group are cut
into slices of their range; running counts within a slice, and the counts of the
slices before it, give every value's rank. Both ways give the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a table that a task can hold the values of.
FEW_ROWS = 1_000_000
#: Slices of a large group, and the distinct values from which a group has slices.
SLICES = 200
LARGE = 100_000


def few_rows(df: DataFrame) -> bool:
    return df.count() <= FEW_ROWS


def value_counts(df: DataFrame, by: Sequence[str], col: str) -> DataFrame:
    """Columns by, col and ``_n``, its rows. Rows with a null there belong to no group."""
    present = F.lit(True)
    for c in (*by, col):
        present = present & F.col(c).isNotNull()
    return df.where(present).groupBy(*by, col).agg(F.count(F.lit(1)).alias("_n"))


def value_ranks(counts: DataFrame, by: Sequence[str], col: str) -> DataFrame:
    """Adds ``_before``, the group's rows with a smaller value, and ``_all``, all of its rows."""
    return running_counts(counts, by, col, ["_n"]).withColumnsRenamed({"_n_before": "_before", "_n_all": "_all"})


def running_counts(counts: DataFrame, by: Sequence[str], col: str, names: Sequence[str]) -> DataFrame:
    """Adds ``<name>_before`` and ``<name>_all`` for each of the named counts: its sum over the group's smaller values, and over all."""
    cuts = F.percentile_approx(col, [i / SLICES for i in range(1, SLICES)], 1000)
    groups = counts.groupBy(*by).agg(*(F.sum(n).alias(f"{n}_all") for n in names), F.when(F.count(F.lit(1)) > LARGE, cuts).alias("_cuts"))
    part = F.when(F.col("_cuts").isNotNull(), F.size(F.filter("_cuts", lambda cut: cut < F.col(col))))
    sliced = counts.join(groups, list(by)).withColumn("_slice", part).drop("_cuts")
    upto = Window.partitionBy(*by, "_slice").orderBy(col).rowsBetween(Window.unboundedPreceding, 0)
    running = sliced.withColumns({f"{n}_before": F.sum(n).over(upto) - F.col(n) for n in names})
    # A few rows for each large group; the others have no slices.
    earlier = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sliced.where("_slice is not null").groupBy(*by, "_slice").agg(*(F.sum(n).alias(f"{n}_s") for n in names))
    sums = sums.withColumns({f"{n}_s": F.sum(f"{n}_s").over(earlier) for n in names})
    out = running.join(sums, [*by, "_slice"], "left")
    out = out.withColumns({f"{n}_before": F.col(f"{n}_before") + F.coalesce(f"{n}_s", F.lit(0)) for n in names})
    return out.drop("_slice", *(f"{n}_s" for n in names))


def ranked_values(df: DataFrame, by: str, col: str) -> DataFrame:
    """Columns by, col, ``_n``, ``_before`` and ``_all`` for each of a group's values."""
    counts = value_counts(df, [by], col)
    if not few_rows(df):
        return value_ranks(counts, [by], col)
    upto = Window.partitionBy(by).orderBy(col).rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumns({"_before": F.sum("_n").over(upto) - F.col("_n"), "_all": F.sum("_n").over(Window.partitionBy(by))})


def _value_at(col: str, name: str, before: str, place: Column) -> Column:
    """The group's value at a place counted from 0, between two values by linear interpolation, as an aggregate."""
    at = lambda place: F.max(F.when((F.col(before) <= place) & (place < F.col(before) + F.col(name)), F.col(col)))
    lo, hi, share = at(F.floor(place)), at(F.ceil(place)), F.max(place - F.floor(place))
    return F.when(share == 0, lo).otherwise((1 - share) * lo + share * hi)


def quantiles(counts: DataFrame, by: Sequence[str], col: str, probs: Sequence[float]) -> DataFrame:
    """Columns by, ``_all`` and ``_q``: exact quantiles with linear interpolation at p * (n - 1), one for each of ``probs``."""
    ranked = value_ranks(counts, by, col)
    found = (_value_at(col, "_n", "_before", F.lit(float(p)) * (F.col("_all") - 1)) for p in probs)
    return ranked.groupBy(*by, "_all").agg(F.array(*found).alias("_q"))


def medians_by_fold_left_out(df: DataFrame, by: str, col: str, fold: str, k: int, name: str) -> DataFrame:
    """Columns by, fold and ``name``: the exact median of a group's rows in all folds but that one.

    Every value is counted once for each fold left out, in a column of its own, so no row is copied.
    """
    names = [f"_n{f}" for f in range(k)]
    counts = df.where(F.col(by).isNotNull() & F.col(col).isNotNull()).groupBy(by, col).agg(*(F.count_if(F.col(fold) != f).alias(n) for f, n in enumerate(names)))
    found = F.array(*(_value_at(col, n, f"{n}_before", (F.col(f"{n}_all") - 1) / 2) for n in names))
    medians = running_counts(counts, [by], col, names).groupBy(by).agg(found.alias("_q"))
    return medians.select(by, F.posexplode("_q").alias(fold, name)).where(F.col(name).isNotNull())


def group_quantiles(df: DataFrame, by: Sequence[str], col: str, probs: Sequence[float], few: bool | None = None) -> DataFrame:
    """Columns by, ``_all`` (the number of values) and ``_q`` for every group that has values.

    ``few`` tells whether ``df`` has few rows, if that is known.
    """
    if not (few_rows(df) if few is None else few):
        return quantiles(value_counts(df, by, col), by, col, probs)
    present = df.where(" and ".join(f"`{c}` is not null" for c in (*by, col)))
    return present.groupBy(*by).agg(F.count(col).alias("_all"), F.percentile(col, F.array(*map(F.lit, probs))).alias("_q"))


def medians(df: DataFrame, by: Sequence[str], col: str, name: str, few: bool | None = None) -> DataFrame:
    """Columns by and ``name``: the exact median of every group that has values."""
    return group_quantiles(df, by, col, [0.5], few).select(*by, F.col("_q")[0].alias(name))


def overall_quantiles(df: DataFrame, col: str, probs: Sequence[float], few: bool | None = None) -> list[float] | None:
    """The quantiles of a whole column, or None if it has no values."""
    row = group_quantiles(df.select(col, F.lit(0).alias("_one")), ["_one"], col, probs, few).first()
    return row["_q"] if row else None
