"""Declared schemas of the raw inputs and the column order of each output.

Nothing is inferred: raw tables are read with these schemas and outputs are
selected in these orders.
"""

from __future__ import annotations

from pyspark.sql import types as T

VENDORS = ("clover", "square", "toast")

MASTER_ITEMS = T.StructType([
    T.StructField("master_item_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("base_price_usd", T.DecimalType(10, 2)),
    T.StructField("clover_name", T.StringType()),
    T.StructField("square_name", T.StringType()),
    T.StructField("toast_name", T.StringType()),
])

LOCATIONS = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("metro", T.StringType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("pos_system", T.StringType()),
])

CLOVER_TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("amount_cents", T.IntegerType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("txn_date", T.DateType()),
    T.StructField("txn_time", T.StringType()),
])

SQUARE_TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("amount", T.DecimalType(10, 2)),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("transaction_at", T.TimestampNTZType()),
])

TOAST_TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("amount", T.DecimalType(10, 2)),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("transaction_ts", T.StringType()),
])

POS_EVENTS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("source_pos", T.StringType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("master_item_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("amount_usd", T.DecimalType(12, 2)),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("arrival_ts", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
])

PIPELINE_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("completed_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_text", T.StringType()),
])

STEP_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("step_name", T.StringType()),
    T.StructField("step_order", T.IntegerType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("completed_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_affected", T.LongType()),
    T.StructField("error_text", T.StringType()),
])

RAW_SCHEMAS = {
    "master_items": MASTER_ITEMS,
    "locations": LOCATIONS,
    "clover_transactions": CLOVER_TRANSACTIONS,
    "square_transactions": SQUARE_TRANSACTIONS,
    "toast_transactions": TOAST_TRANSACTIONS,
    "pos_events": POS_EVENTS,
    "pipeline_runs": PIPELINE_RUNS,
    "step_runs": STEP_RUNS,
}

FEED_TABLES = {v: f"{v}_transactions" for v in VENDORS}

STAGED_COLUMNS = [
    "transaction_id", "source_pos", "location_id", "source_item_name",
    "master_item_id", "quantity", "amount", "transaction_ts", "payment_method",
]
FACT_COLUMNS = [c for c in STAGED_COLUMNS if c != "source_item_name"]
#: Stored lines are sorted by time; ids settle ties.
LINE_ORDER = ["transaction_ts", "transaction_id"]
DAILY_MENU_COLUMNS = [
    "sales_date", "location_id", "location_name", "metro", "master_item_id",
    "menu_category", "base_price_usd", "line_items", "approx_orders", "units_sold",
    "gross_sales", "discount_amount", "net_sales", "source_system_count",
]
DAILY_MENU_KEY = ["sales_date", "location_id", "master_item_id"]
EVENT_COLUMNS = [f.name for f in POS_EVENTS.fields]
