"""Quantile bins and equal-width bins.

Bin edges are computed first (a single row, a few doubles)
and applied as constants, so the row-level data is never shuffled or joined
for binning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.ranks import overall_quantiles


def quantile_edges(df: DataFrame, col: str, q: int = 10, exact: bool = True, accuracy: int = 10000) -> list[float]:
    """The distinct quantiles at j/q, j = 0..q, ascending; none for a column without values.

    Exact edges interpolate linearly at position p * (n - 1); approximate ones
    are values of the column within rank error n / accuracy.
    """
    probs = [j / q for j in range(q + 1)]
    found = overall_quantiles(df, col, probs) if exact else df.agg(F.percentile_approx(col, probs, accuracy)).first()[0]
    return sorted(set(found or []))


def bin_by_edges(value: Column, edges: list[float] | None) -> Column:
    """Right-closed bin from 0: the number of interior edges strictly below the value.

    ``edges`` are the distinct ascending edges; the interior ones are all but
    the first and the last. NULL value, or fewer than two edges, gives NULL.
    """
    if not edges or len(edges) < 2:
        return F.lit(None).cast("int")
    below = F.lit(0)
    for e in edges[1:-1]:
        below = below + F.when(F.lit(float(e)) < value, F.lit(1)).otherwise(F.lit(0))
    return F.when(value.isNotNull(), below).cast("int")


def quantile_bin(
    df: DataFrame, col: str, out_col: str, q: int = 10, exact: bool = True, accuracy: int = 10000
) -> DataFrame:
    """Equal-frequency bins of ``col`` with merged duplicate edges (see ``bin_by_edges``).

    Like fitting a discretizer: the q + 1 edges are computed first,
    reach the driver as a single row and enter the row expression as
    constants, so the rows are neither shuffled nor joined.
    """
    return df.withColumn(out_col, bin_by_edges(F.col(col), quantile_edges(df, col, q, exact, accuracy)))


def axis_range(df: DataFrame, col: str, prefix: str) -> list[Column]:
    """Aggregates giving min and max of a column, widened by 0.5 when equal."""
    lo, hi = F.min(col), F.max(col)
    return [
        F.when(lo == hi, lo - F.lit(0.5)).otherwise(lo).alias(f"{prefix}_lo"),
        F.when(lo == hi, hi + F.lit(0.5)).otherwise(hi).alias(f"{prefix}_hi"),
    ]


def equal_width_bin(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Left-closed equal-width bin 0..bins-1; the maximum goes to the last bin."""
    w = (hi - lo) / F.lit(bins)
    raw = F.floor((value - lo) / w).cast("int")
    return F.when(value.isNotNull(), F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)))
