"""Declared schemas of the retail input tables and of the stage outputs.

Input tables are bound by column name, never by position: the declared
columns are selected and cast to their declared types, and a missing
required column fails the read with its name.
"""

from __future__ import annotations

from pyspark.sql import types as T

SALES = "sales_transactions"
SKU_MASTER = "sku_master"
STORE_MASTER = "store_master"
PROMOTIONS = "promotions"
CUSTOMER_MASTER = "customer_master"
INVENTORY = "inventory_snapshot"
FLAGS = "sku_inventory_flags"

# The six side tables, in the order the quality report lists them.
SIDE_TABLES = (SKU_MASTER, INVENTORY, STORE_MASTER, CUSTOMER_MASTER, PROMOTIONS, FLAGS)

# The seven inputs every full run needs, in the order the input check lists them.
REQUIRED_TABLES = (SALES, SKU_MASTER, INVENTORY, FLAGS, STORE_MASTER, CUSTOMER_MASTER, PROMOTIONS)

# Declared types of the columns the jobs read, per table.
DECLARED_TYPES: dict[str, dict[str, T.DataType]] = {
    SALES: {
        "txn_id": T.LongType(),
        "date": T.TimestampNTZType(),
        "receipt_id": T.StringType(),
        "store_id": T.StringType(),
        "sku_id": T.StringType(),
        "customer_id": T.StringType(),
        "quantity": T.StringType(),
        "unit_price": T.DoubleType(),
        "total_value": T.DoubleType(),
        "discount_pct": T.DoubleType(),
        "promo_id": T.StringType(),
        "loaded_at": T.TimestampNTZType(),
    },
    SKU_MASTER: {
        "sku_id": T.StringType(),
        "sku_name": T.StringType(),
        "category": T.StringType(),
        "unit_price": T.DoubleType(),
        "cost_price": T.DoubleType(),
    },
    INVENTORY: {
        "store_id": T.StringType(),
        "sku_id": T.StringType(),
        "stock_on_hand": T.LongType(),
        "reorder_point": T.LongType(),
        "safety_stock": T.LongType(),
    },
    FLAGS: {
        "sku_id": T.StringType(),
        "flag": T.StringType(),
        "flagged_on": T.DateType(),
    },
    STORE_MASTER: {"store_id": T.StringType()},
    CUSTOMER_MASTER: {"customer_id": T.StringType()},
    PROMOTIONS: {"promo_id": T.StringType(), "start_date": T.DateType(), "end_date": T.DateType()},
}

# Columns each table must carry for the jobs to run, in the order they are reported.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    SALES: (
        "date", "receipt_id", "store_id", "sku_id", "customer_id",
        "quantity", "unit_price", "total_value", "discount_pct", "promo_id",
    ),
    SKU_MASTER: ("sku_id", "sku_name", "category", "unit_price", "cost_price"),
    INVENTORY: ("store_id", "sku_id", "stock_on_hand", "reorder_point", "safety_stock"),
    FLAGS: ("sku_id", "flag"),
    STORE_MASTER: ("store_id",),
    CUSTOMER_MASTER: (),
    PROMOTIONS: (),
}

# The ten sales columns the jobs use; two stored lines equal on all ten are copies.
SALES_COLUMNS = REQUIRED_COLUMNS[SALES]

# Column order of the weekly SKU demand table.
WEEKLY_COLUMNS = (
    "week_start", "sku_id", "units_sold", "revenue", "avg_unit_price",
    "avg_discount_pct", "promo_txn_share", "transactions", "customers", "stores",
)

# Column order of the SKU risk table.
RISK_COLUMNS = (
    "sku_id", "forecast_8w_units", "avg_weekly_forecast", "stock_on_hand",
    "reorder_point", "safety_stock", "stores", "sku_name", "category",
    "unit_price", "cost_price", "stockout_gap_units", "overstock_excess_units",
    "stockout_high", "overstock_high", "stockout_risk_pct", "overstock_ratio",
    "action", "sales_at_risk", "capital_locked", "risk_flag_source",
    "slow_mover_flag", "priority_value",
)

# The twelve model features, in the order the model reads them.
FEATURES = (
    "lag1", "lag2", "lag4", "lag13", "lag26", "lag52",
    "roll4", "roll13", "roll52", "sin52", "cos52", "category_code",
)
LAGS = (1, 2, 4, 13, 26, 52)
ROLL_WINDOWS = (4, 13, 52)

# Recommended actions, by which risk conditions hold.
ACTION_WATCH = "Watch / volatile"
ACTION_REORDER = "Reorder now"
ACTION_MARKDOWN = "Markdown / clear"
ACTION_HEALTHY = "Healthy"

# Supplied flag values the risk stage looks up.
FLAG_STOCKOUT = "STOCKOUT_RISK"
FLAG_SLOW_MOVER = "SLOW_MOVER"
