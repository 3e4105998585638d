"""Row-level derived features: codes, flags, interactions and transforms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast import spec
from shelfcast.functions.columns import age, cross_category, finite_or_null, flag, ordinal, prefix, safe_ratio


def category_keys(df: DataFrame) -> DataFrame:
    """Item category and category-by-outlet-type key."""
    return df.withColumn("Item_Cat", prefix("X1", 2)).withColumn("Cat_x_Outlet", cross_category(["Item_Cat", "X11"]))


def category_codes(df: DataFrame) -> DataFrame:
    """Outlet age, item category, ordinal codes, grocery flag and category-by-outlet-type key."""
    return category_keys(df).withColumns(
        {
            "Outlet_Age": age("X8", spec.AS_OF_YEAR),
            "X9_ord": ordinal("X9", spec.OUTLET_SIZE_LEVELS),
            "X10_ord": ordinal("X10", spec.LOCATION_TIER_LEVELS),
            "X11_ord": ordinal("X11", spec.OUTLET_TYPE_LEVELS),
            "Is_Grocery": flag("X11", spec.GROCERY),
        }
    )


def price_transforms(df: DataFrame) -> DataFrame:
    """Price interactions, powers and the price-per-weight ratio (needs category_codes)."""
    x6 = F.col("X6")
    return df.withColumns(
        {
            "MRP_x_OutletType": x6 * F.col("X11_ord"),
            "MRP_x_Grocery": x6 * F.col("Is_Grocery"),
            "MRP_x_OutletAge": x6 * F.col("Outlet_Age"),
            "MRP_x_Tier": x6 * F.col("X10_ord"),
            "MRP_x_Size": x6 * F.col("X9_ord"),
            "Weight_x_MRP": F.col("X2") * x6,
            "MRP_squared": x6 * x6,
            "Log_MRP": finite_or_null(F.when(x6 > F.lit(-1.0), F.log1p(x6))),
            "Sqrt_MRP": F.when(x6 >= F.lit(0.0), F.sqrt(x6)),
            "Price_Per_Weight": finite_or_null(safe_ratio(x6, "X2", spec.EPS)),
        }
    )


def align_columns(df: DataFrame, like: list[str], fill: float = 0.0) -> DataFrame:
    """Columns of ``like`` in that order; missing ones are added as ``fill``, extra ones dropped."""
    present = set(df.columns)
    return df.select(*[F.col(c) if c in present else F.lit(fill).alias(c) for c in like])
