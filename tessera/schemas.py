"""Column layouts and declared rules of every layer.

The flat sheet has 29 columns in a fixed source order. Silver types the two
date columns and adds a load stamp. Gold is four entity dimensions, a
calendar and the sales fact.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

# The 29 sheet columns in source order, with their Bronze types.
SHEET_FIELDS: list[tuple[str, T.DataType]] = [
    ("continent", T.StringType()),
    ("country_or_state", T.StringType()),
    ("province_or_city", T.StringType()),
    ("shop_name", T.StringType()),
    ("shop_age", T.IntegerType()),
    ("pc_make", T.StringType()),
    ("pc_model", T.StringType()),
    ("storage_type", T.StringType()),
    ("storage_capacity", T.StringType()),
    ("ram", T.StringType()),
    ("pc_market_price", MONEY),
    ("customer_name", T.StringType()),
    ("customer_surname", T.StringType()),
    ("customer_contact_number", T.StringType()),
    ("customer_email_address", T.StringType()),
    ("sales_person_name", T.StringType()),
    ("sales_person_department", T.StringType()),
    ("total_sales_per_employee", T.IntegerType()),
    ("cost_price", MONEY),
    ("sale_price", MONEY),
    ("payment_method", T.StringType()),
    ("discount_amount", MONEY),
    ("purchase_date", T.StringType()),
    ("ship_date", T.StringType()),
    ("finance_amount", MONEY),
    ("credit_score", T.IntegerType()),
    ("channel", T.StringType()),
    ("priority", T.StringType()),
    ("cost_of_repairs", MONEY),
]
SHEET_COLUMNS = [n for n, _ in SHEET_FIELDS]
SHEET_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SHEET_FIELDS])

DATE_COLUMNS = ["purchase_date", "ship_date"]
TEXT_COLUMNS = [n for n, t in SHEET_FIELDS if isinstance(t, T.StringType)]
DESCRIPTIVE_TEXT_COLUMNS = [c for c in TEXT_COLUMNS if c not in DATE_COLUMNS]
NUMERIC_COLUMNS = [n for n, t in SHEET_FIELDS if not isinstance(t, T.StringType)]
INT_COLUMNS = [n for n, t in SHEET_FIELDS if isinstance(t, T.IntegerType)]
DECIMAL_COLUMNS = [n for n, t in SHEET_FIELDS if isinstance(t, T.DecimalType)]

# Declared character widths of the staging text columns.
TEXT_WIDTHS: dict[str, int] = {
    "continent": 50,
    "country_or_state": 100,
    "province_or_city": 100,
    "shop_name": 150,
    "pc_make": 50,
    "pc_model": 100,
    "storage_type": 20,
    "storage_capacity": 20,
    "ram": 20,
    "customer_name": 100,
    "customer_surname": 100,
    "customer_contact_number": 50,
    "customer_email_address": 200,
    "sales_person_name": 100,
    "sales_person_department": 100,
    "payment_method": 30,
    "channel": 20,
    "priority": 20,
}

# Amount columns an older extract layout does not carry; they load as 0.00.
DEFAULTED_AMOUNTS = ["discount_amount", "finance_amount", "cost_of_repairs"]

SILVER_FIELDS: list[tuple[str, T.DataType]] = [
    (n, T.DateType() if n in DATE_COLUMNS else t) for n, t in SHEET_FIELDS
] + [("load_date_time", T.TimestampNTZType())]
SILVER_SCHEMA = T.StructType([T.StructField(n, t, n != "load_date_time") for n, t in SILVER_FIELDS])

# Lineage columns carried by rows landed from delivered extract files.
LINEAGE_FIELDS: list[tuple[str, T.DataType]] = [
    ("source_file", T.StringType()),
    ("source_line", T.IntegerType()),
    ("received_at", T.TimestampNTZType()),
]
LANDED_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in SHEET_FIELDS + LINEAGE_FIELDS]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("source_line", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
EXTRACT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# Quarantine reasons, in the order a line is tested for them.
REASONS = ["field_count", "bad_number", "too_long", "missing_value", "bad_date"]

CALENDAR_FIELDS: list[tuple[str, T.DataType]] = [
    ("date_id", T.IntegerType()),
    ("full_date", T.DateType()),
    ("day_of_month", T.ByteType()),
    ("month_number", T.ByteType()),
    ("month_name", T.StringType()),
    ("quarter", T.ByteType()),
    ("year", T.ShortType()),
    ("weekday_name", T.StringType()),
]

FACT_MEASURES = [
    "cost_price",
    "sale_price",
    "payment_method",
    "discount_amount",
    "finance_amount",
    "channel",
    "priority",
    "cost_of_repairs",
    "credit_score",
]
FACT_FIELDS: list[tuple[str, T.DataType]] = [
    ("sale_id", T.LongType()),
    ("location_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("product_id", T.LongType()),
    ("employee_id", T.LongType()),
    ("purchase_date_id", T.IntegerType()),
    ("ship_date_id", T.IntegerType()),
    ("cost_price", MONEY),
    ("sale_price", MONEY),
    ("payment_method", T.StringType()),
    ("discount_amount", MONEY),
    ("finance_amount", MONEY),
    ("channel", T.StringType()),
    ("priority", T.StringType()),
    ("cost_of_repairs", MONEY),
    ("credit_score", T.IntegerType()),
]
FACT_COLUMNS = [n for n, _ in FACT_FIELDS]
# Fact columns that must be supplied by the source row.
FACT_REQUIRED_MEASURES = [
    "cost_price",
    "sale_price",
    "payment_method",
    "discount_amount",
    "finance_amount",
    "channel",
    "priority",
    "cost_of_repairs",
]


def struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])
