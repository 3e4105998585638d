"""Cleaning and imputation over the tagged train-and-test population.

Every statistic is an aggregate joined back on its key, never a window over
row-level data: the aggregate combines map-side, so a hot key (one outlet
with a tenth of all rows) costs one partial row per task, and the joined
lookup holds one row per key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast import spec
from shelfcast.functions.columns import replace_exact
from shelfcast.operators.ranks import few_rows, medians, overall_quantiles


def union_tagged(train: DataFrame, test: DataFrame, tag: str = spec.SOURCE) -> DataFrame:
    """Appends test rows to train rows by column name with a source tag.

    Columns missing on one side (the label on test rows) are NULL.
    """
    return train.withColumn(tag, F.lit("train")).unionByName(
        test.withColumn(tag, F.lit("test")), allowMissingColumns=True
    )


def normalize_labels(df: DataFrame, col: str, mapping: Mapping[str, str] = spec.FAT_LABEL_MAP) -> DataFrame:
    """Exact whole-value replacement of spelling variants."""
    return df.withColumn(col, replace_exact(col, mapping))


def impute_median(
    df: DataFrame,
    col: str,
    levels: Sequence[Sequence[str]],
    exact: bool = True,
    accuracy: int = 10000,
) -> DataFrame:
    """Fills NULLs stage by stage with group medians; each stage sees earlier fills.

    ``levels`` lists the grouping keys per stage; an empty list is the global
    median. Rows with a NULL key form no group and skip that stage. Observed
    values never change, so only rows without one are joined with medians. ``exact=False`` uses ``percentile_approx`` (a value of
    the group within rank error 1/accuracy) for groups too large to sort.
    """
    known, missing, few = df.where(F.col(col).isNotNull()), df.where(F.col(col).isNull()), exact and few_rows(df)
    for i, keys in enumerate(levels):
        fill, out = f"_fill{i}", known.unionByName(missing)
        if keys:
            present = F.lit(True)
            for k in keys:
                present = present & F.col(k).isNotNull()
            approximate = F.percentile_approx(col, 0.5, accuracy).alias(fill)
            stats = medians(out, keys, col, fill, few) if exact else out.where(present).groupBy(*keys).agg(approximate)
            missing = missing.join(stats, list(keys), "left")
        else:
            # One value, applied as a constant.
            overall = (overall_quantiles(out, col, [0.5], few) or [None])[0] if exact else out.agg(F.percentile_approx(col, 0.5, accuracy)).first()[0]
            missing = missing.withColumn(col, F.coalesce(F.col(col), F.lit(overall).cast("double")))
            continue
        missing = missing.withColumn(col, F.coalesce(F.col(col), F.col(fill))).drop(fill)
    return known.unionByName(missing)


def replace_sentinel(
    df: DataFrame, col: str, by: str, sentinel: float = 0.0, stats_from: DataFrame | None = None
) -> DataFrame:
    """Replaces the sentinel with the group mean; the mean counts the sentinels.

    NULLs stay NULL; a sentinel in a row with a NULL key becomes NULL.
    ``stats_from`` is the table to take the means from, if ``df`` is a longer plan
    over the same rows.
    """
    stats = (df if stats_from is None else stats_from).where(F.col(by).isNotNull()).groupBy(by).agg(F.avg(col).alias("_group_mean"))
    out = df.join(stats, by, "left")
    return out.withColumn(
        col, F.when(F.col(col) == F.lit(sentinel), F.col("_group_mean")).otherwise(F.col(col))
    ).drop("_group_mean")


def impute_from_key(
    df: DataFrame,
    col: str,
    key: str,
    order: Sequence[str | object],
    default: str,
    stats_from: DataFrame | None = None,
) -> DataFrame:
    """Fills a NULL with the key's first non-NULL value in ``order``, else ``default``.

    ``stats_from`` is as in :func:`replace_sentinel`.
    """
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    known = (
        (df if stats_from is None else stats_from).where(F.col(col).isNotNull() & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(F.col(col), order_struct).alias("_known"))
    )
    out = df.join(known, key, "left")
    return out.withColumn(col, F.coalesce(F.col(col), F.col("_known"), F.lit(default))).drop("_known")


def source_rank(tag: str = spec.SOURCE):
    """0 for training rows, 1 for test rows: training rows come first."""
    return F.when(F.col(tag) == F.lit("train"), F.lit(0)).otherwise(F.lit(1))


def clean(df: DataFrame, exact: bool = True) -> DataFrame:
    """The cleaning stage: fat labels, item weight, visibility, outlet size, as far as ``df`` has these columns.

    The three item-weight stages depend on each other and refer to the input
    eight times, so a table with weights should be a written one. The visibility
    means and the known outlet sizes are aggregated from the input itself.
    """
    out = df
    if "X3" in df.columns:
        out = normalize_labels(out, "X3")
    if "X2" in df.columns:
        out = impute_median(out, "X2", [["X1"], ["X5"], []], exact=exact)
    if "X4" in df.columns:
        out = replace_sentinel(out, "X4", "X5", stats_from=df)
    if "X9" in df.columns:
        order = [source_rank(), F.col(spec.RECEIVED_AT), F.col(spec.ID)]
        out = impute_from_key(out, "X9", "X7", order, spec.DEFAULT_OUTLET_SIZE, stats_from=df)
    return out
