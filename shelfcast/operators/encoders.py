"""Categorical encoders: indicators in long form and smoothed target encodings.

Encodings of several columns are computed together on an unpivoted
(column, value) view, so all columns share one shuffle instead of one each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast import spec


def long_values(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (spec.ID,)) -> DataFrame:
    """Unpivots ``cols`` (cast to text) into (keep..., column, value)."""
    as_text = df.select(*keep, *[F.col(c).cast("string").alias(c) for c in cols])
    return as_text.unpivot(list(keep), list(cols), "column", "value")


def one_hot_long(df: DataFrame, cols: Sequence[str], drop_first: bool = True) -> DataFrame:
    """(row_id, feature) for every value that is a kept level; a missing pair means 0.

    Levels are the distinct non-NULL values over all rows, sorted by code
    point (Spark compares strings as UTF-8 bytes, which is code point order);
    the first is dropped. The first levels of all columns are one row, found before the
    columns are unpivoted (the smallest text by column would need a sort of all
    values) and applied as constants.
    """
    text = {c: F.col(c).cast("string") for c in cols}
    kept = {c: text[c].isNotNull() for c in cols}
    if drop_first:
        firsts = df.agg(*(F.min(text[c]).alias(c) for c in cols)).first()
        kept = {c: text[c] != F.lit(firsts[c]) for c in cols}
    named = df.select(spec.ID, *(F.when(kept[c], F.concat(F.lit(f"{c}_"), text[c])).alias(c) for c in cols))
    return named.unpivot([spec.ID], list(cols), "column", "feature").where(F.col("feature").isNotNull()).select(spec.ID, "feature")


def level_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, levels): distinct non-NULL values per column."""
    vals = long_values(df, cols).where(F.col("value").isNotNull())
    counts = vals.groupBy("column").agg(F.count_distinct("value").alias("levels"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return names.join(counts, "column", "left").fillna(0, subset=["levels"])


def level_dictionary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, value, position): a place for every non-NULL value of each column but its first, counted from 0 over all columns.

    Kept beside a model, it gives any later row the same indicators.
    """
    vals = long_values(df, cols, keep=()).where(F.col("value").isNotNull()).distinct()
    turn = vals.withColumn("_turn", F.row_number().over(Window.partitionBy("column").orderBy("value")) - 2)
    sizes = {r["column"]: r["n"] for r in turn.groupBy("column").agg((F.count(F.lit(1)) - 1).alias("n")).collect()}
    firsts = F.create_map(*[F.lit(x) for i, c in enumerate(cols) for x in (c, sum(sizes.get(b, 0) for b in cols[:i]))])
    return turn.where("_turn >= 0").select("column", "value", (F.element_at(firsts, F.col("column")) + F.col("_turn")).cast("int").alias("position"))


def indicator_positions(df: DataFrame, dictionary: DataFrame, cols: Sequence[str], name: str = "indicators") -> DataFrame:
    """Adds the sorted positions of the row's values: its indicators that are 1. A value that the dictionary lacks has none."""
    out = df
    for c in cols:
        own = dictionary.where(F.col("column") == c).select(F.col("value").alias("_value"), F.col("position").alias(f"_at_{c}"))
        out = out.join(own, out[c].cast("string") == own["_value"], "left").drop("_value")
    ones = F.array_compact(F.array(*(f"_at_{c}" for c in cols)))
    return out.withColumn(name, ones).drop(*(f"_at_{c}" for c in cols))


def target_encoding_table(
    labelled: DataFrame, cols: Sequence[str], target: str = spec.LABEL, m: float = spec.SMOOTHING
) -> DataFrame:
    """(column, value, n, y_mean, enc, prior): smoothed label means per value.

    enc = (n * y_mean + m * mu) / (n + m) with mu the mean over all labelled rows.
    """
    mu = F.lit(labelled.agg(F.avg(target)).first()[0]).cast("double")
    vals = long_values(labelled, cols, keep=[target]).where(F.col("value").isNotNull())
    stats = vals.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"), F.avg(target).alias("y_mean"))
    enc = (F.col("n") * F.col("y_mean") + F.lit(float(m)) * mu) / (F.col("n") + F.lit(float(m)))
    return stats.select("column", "value", "n", "y_mean", enc.alias("enc"), mu.alias("prior"))


def oof_encoding_lookup(
    rows: DataFrame,
    cols: Sequence[str],
    fold_col: str = "fold",
    target: str = spec.LABEL,
    m: float = spec.SMOOTHING,
) -> tuple[DataFrame, DataFrame]:
    """(column, value, _fk, _enc) and the prior mu as a constant column.

    ``_fk`` is the fold whose labels are left out, or -1 for the full-data
    encoding: enc = (S - s + m * mu) / (N - n + m), with value totals S, N and
    own-fold s, n, all from one aggregate per (column, value, fold). The
    lookup has one row per value and fold, so its size follows the columns'
    cardinality, not the row count.
    """
    labelled = rows.where(F.col(fold_col).isNotNull() & F.col(target).isNotNull())
    # The prior is one number, used in every encoded column: computed once, applied as a constant.
    mu = F.lit(labelled.agg(F.avg(target)).first()[0]).cast("double")
    lab_vals = long_values(labelled, cols, keep=[target, fold_col]).where(F.col("value").isNotNull())
    per_fold = lab_vals.groupBy("column", "value", fold_col).agg(
        F.sum(target).alias("_own_s"), F.count(F.lit(1)).alias("_own_n")
    )
    totals = per_fold.groupBy("column", "value").agg(F.sum("_own_s").alias("_tot_s"), F.sum("_own_n").alias("_tot_n"))
    full = totals.select("column", "value", F.lit(-1).alias(fold_col), F.lit(0.0).alias("_own_s"),
                         F.lit(0).cast("bigint").alias("_own_n"), "_tot_s", "_tot_n")
    lookup = per_fold.join(totals, ["column", "value"]).select(
        "column", "value", fold_col, "_own_s", "_own_n", "_tot_s", "_tot_n"
    ).unionByName(full)
    mf = F.lit(float(m))
    lookup = lookup.select(
        "column",
        "value",
        F.col(fold_col).cast("int").alias("_fk"),
        ((F.col("_tot_s") - F.col("_own_s") + mf * mu) / (F.col("_tot_n") - F.col("_own_n") + mf)).alias("_enc"),
    )
    return lookup, mu


def oof_target_encoding(
    rows: DataFrame,
    cols: Sequence[str],
    fold_col: str = "fold",
    target: str = spec.LABEL,
    m: float = spec.SMOOTHING,
) -> DataFrame:
    """(row_id, source, fold, column, enc) for every row and column.

    Labelled rows (non-NULL fold) use labels outside their own fold; other
    rows use the full-data encoding; NULL or unseen values give mu.
    """
    lookup, mu = oof_encoding_lookup(rows, cols, fold_col, target, m)
    all_vals = long_values(rows, cols, keep=[spec.ID, spec.SOURCE, fold_col]).withColumn(
        "_fk", F.coalesce(F.col(fold_col), F.lit(-1))
    )
    joined = all_vals.join(lookup, ["column", "value", "_fk"], "left")
    return joined.select(
        spec.ID,
        spec.SOURCE,
        F.col(fold_col).cast("int").alias(fold_col),
        "column",
        F.coalesce(F.col("_enc"), mu).alias("enc"),
    )


def attach_oof_encodings(
    rows: DataFrame,
    cols: Sequence[str],
    fold_col: str = "fold",
    target: str = spec.LABEL,
    m: float = spec.SMOOTHING,
    suffix: str = "_bte",
    stats_from: DataFrame | None = None,
) -> DataFrame:
    """Adds ``<col><suffix>`` to every row, with the rules of :func:`oof_target_encoding`.

    ``stats_from`` (default ``rows``) is the table the lookup is aggregated
    from, when ``rows`` is a wider plan over the same rows.

    One join per column on (value, fold key) against that column's slice of
    the lookup; the row table itself is never shuffled when the slices are
    small enough to broadcast, which the planner decides at run time.
    """
    lookup, mu = oof_encoding_lookup(rows if stats_from is None else stats_from, cols, fold_col, target, m)
    out = rows.withColumn("_fk", F.coalesce(F.col(fold_col), F.lit(-1)))
    for c in cols:
        part = lookup.where(F.col("column") == F.lit(c)).select(
            F.col("value").alias("_v"), F.col("_fk").alias("_fk2"), F.col("_enc").alias("_e")
        )
        cond = (F.col(c).cast("string") == F.col("_v")) & (F.col("_fk") == F.col("_fk2"))
        out = out.join(part, cond, "left").withColumn(f"{c}{suffix}", F.coalesce(F.col("_e"), mu)).drop(
            "_v", "_fk2", "_e")
    return out.drop("_fk")


def encode_with_table(rows: DataFrame, table: DataFrame, cols: Sequence[str], prefix: str = "enc_") -> DataFrame:
    """Adds ``<prefix><col>`` from a target-encoding table; unseen or NULL values get the prior."""
    prior = F.lit(table.agg(F.first("prior")).first()[0]).cast("double")
    out = rows
    for c in cols:
        lk = table.where(F.col("column") == F.lit(c)).select(
            F.col("value").alias(f"_v_{c}"), F.col("enc").alias(f"_e_{c}")
        )
        out = out.join(lk, out[c].cast("string") == lk[f"_v_{c}"], "left")
        out = out.withColumn(f"{prefix}{c}", F.coalesce(F.col(f"_e_{c}"), prior)).drop(
            f"_v_{c}", f"_e_{c}"
        )
    return out


def smoothing_errors(rows: DataFrame, cols: Sequence[str], strengths: Sequence[int], fold_col: str = "fold",
                     target: str = spec.LABEL) -> DataFrame:
    """(column, m, mae, best): how well out-of-fold encodings of each smoothing strength match the labels.

    ``rows`` are labelled and have a fold. mae is the mean over folds of each
    fold's mean absolute error; the best strength has the lowest, the smallest
    one on ties. All strengths share one pass. NULL values are encoded as the mean.
    """
    mu = F.lit(rows.agg(F.avg(target)).first()[0]).cast("double")
    vals = long_values(rows, cols, keep=[target, fold_col])
    own = vals.where(F.col("value").isNotNull()).groupBy("column", "value", fold_col).agg(
        F.sum(target).alias("_s"), F.count(F.lit(1)).alias("_n"))
    totals = own.groupBy("column", "value").agg(F.sum("_s").alias("_all_s"), F.sum("_n").alias("_all_n"))
    rest = own.join(totals, ["column", "value"]).select(
        "column", "value", fold_col, (F.col("_all_s") - F.col("_s")).alias("_s"), (F.col("_all_n") - F.col("_n")).alias("_n"))

    def error(m: int):
        encoding = F.coalesce((F.col("_s") + F.lit(float(m)) * mu) / (F.col("_n") + F.lit(float(m))), mu)
        return F.abs(F.col(target) - encoding)

    joined = vals.join(rest, ["column", "value", fold_col], "left")
    per_fold = joined.groupBy("column", fold_col).agg(*[F.avg(error(m)).alias(f"m{m}") for m in strengths])
    errors = per_fold.groupBy("column").agg(
        F.array(*[F.struct(F.avg(f"m{m}").alias("mae"), F.lit(m).alias("m")) for m in strengths]).alias("e"))
    out = errors.select("column", F.array_min("e")["m"].alias("_best"), F.explode("e").alias("e"))
    return out.select("column", "e.m", "e.mae", (F.col("e.m") == F.col("_best")).alias("best"))
