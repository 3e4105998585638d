"""Column names and constants of the item-by-outlet price problem.

The raw columns are X1 to X11 and the label Y. The values below define the
cleaning and feature rules; they are kept together so every job uses the same.
"""

from __future__ import annotations

ID = "row_id"
LABEL = "Y"
SOURCE = "source"
RECEIVED_AT = "received_at"
FEATURE_COLUMNS_RAW = ["X1", "X2", "X3", "X4", "X5", "X6", "X7", "X8", "X9", "X10", "X11"]
NUMERIC_RAW = ["X2", "X4", "X6"]

# Fat label spellings and the clean value each one maps to (exact, case-sensitive).
FAT_LABEL_MAP = {"LF": "Low Fat", "low fat": "Low Fat", "reg": "Regular"}

# Ordinal levels, in code order 0, 1, 2, ...
OUTLET_SIZE_LEVELS = ["Small", "Medium", "High"]
LOCATION_TIER_LEVELS = ["Tier 1", "Tier 2", "Tier 3"]
OUTLET_TYPE_LEVELS = ["Grocery Store", "Supermarket Type1", "Supermarket Type2", "Supermarket Type3"]
GROCERY = "Grocery Store"
DEFAULT_OUTLET_SIZE = "Small"

AS_OF_YEAR = 2026          # outlet age is this year minus the opening year
EPS = 1e-3                 # added to every ratio denominator
SMOOTHING = 20             # strength of the smoothed target encoding
SEED = 42
ENCODING_FOLDS = 5         # folds for target encoding and tuning
MODEL_FOLDS = 10           # folds for base models and stacking
PRICE_BINS = 10            # price deciles

# Columns encoded by smoothed label means, in feature order.
TARGET_ENCODED = ["X7", "X5", "X11", "Item_Cat", "X10", "MRP_bin", "Cat_x_Outlet"]
# Columns expanded to indicators with the first sorted level dropped.
ONE_HOT = ["X3", "X5", "X7", "X11", "Item_Cat", "Cat_x_Outlet"]
# Identifier-like columns removed before modelling.
DROPPED_FOR_MODEL = ["X1", "X8", "X9", "X10", "source"]

# The 48 numeric model features, in the order the feature table lists them.
NUMERIC_FEATURES = [
    "X2", "X4", "X6",
    "Outlet_Age", "X9_ord", "X10_ord", "X11_ord", "Is_Grocery",
    "MRP_x_OutletType", "MRP_x_Grocery", "MRP_x_OutletAge", "MRP_x_Tier", "MRP_x_Size",
    "Vis_Ratio", "MRP_squared", "Log_MRP", "Sqrt_MRP", "MRP_dev_outlet", "Price_Per_Weight",
    "MRP_bin", "MRP_pct_in_outlet", "Outlet_item_count", "Vis_dev_outlet", "MRP_ratio_outlet",
    "Weight_x_MRP", "Item_MRP_mean", "Item_MRP_std", "Item_MRP_min", "Item_MRP_max",
    "MRP_dev_from_item_mean", "Item_Outlet_freq", "Outlet_price_diversity", "MRP_dev_type_outlet",
    "X7_bte", "X5_bte", "X11_bte", "Item_Cat_bte", "X10_bte", "MRP_bin_bte", "Cat_x_Outlet_bte",
    "Out_Y_mean", "Out_Y_std", "Out_Y_med", "Item_Y_mean", "Item_Y_std",
    "ItemID_Y_mean", "ItemID_Y_std", "ItemID_count",
]

# Those of them that labels go into.
LABEL_FEATURES = NUMERIC_FEATURES[NUMERIC_FEATURES.index("X7_bte"):]

# Models of the prediction store, in the order the store lists them.
STORED_MODELS = [
    "Ridge_a5", "ExtraTrees", "HistGBM", "XGB_s42", "XGB_s123",
    "LGB_s42_l63", "LGB_s123_l127", "CB_d4_s42", "CB_d5_s123", "CB_d6_s777",
]

# Default blend weights for apply_blend; every other model weighs 0.
DEFAULT_BLEND_WEIGHTS = {
    "CB_d5_s123": 0.35, "CB_d4_s42": 0.25, "XGB_s42": 0.2, "LGB_s42_l63": 0.15, "HistGBM": 0.05,
}

# Features of the correlation heatmap, in display order.
CORRELATION_COLUMNS = [
    "X2", "X4", "X6", "Outlet_Age", "MRP_x_OutletType", "MRP_squared", "Log_MRP",
    "Out_Y_mean", "ItemID_Y_mean", "Y",
]

# Validation bounds of ingest.
MIN_YEAR, MAX_YEAR = 1900, 2026
