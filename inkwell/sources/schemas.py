"""Declared schemas of the raw extracts and their change feeds.

Every table is read with these schemas, never inferred, so a changed extract
fails loudly instead of silently changing column types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
TOTAL_MONEY = T.DecimalType(38, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "publisher_list": _schema(
        ("publisher_id", T.StringType()),
        ("publisher_name", T.StringType()),
        ("country", T.StringType()),
    ),
    "staff": _schema(
        ("employee_id", T.StringType()),
        ("employee_name", T.StringType()),
        ("birth_date", T.DateType()),
        ("hire_date", T.DateType()),
        ("role", T.StringType()),
    ),
    "supplier_list": _schema(
        ("supplier_id", T.StringType()),
        ("supplier_name", T.StringType()),
        ("city", T.StringType()),
        ("phone", T.StringType()),
    ),
    "book_catalog": _schema(
        ("book_id", T.StringType()),
        ("title", T.StringType()),
        ("publisher_id", T.StringType()),
        ("purchase_price", MONEY),
        ("sale_price", MONEY),
        ("stock_qty", T.IntegerType()),
        ("updated_at", T.TimestampNTZType()),
    ),
    "book_price_history": _schema(
        ("book_id", T.StringType()),
        ("valid_from", T.DateType()),
        ("sale_price", MONEY),
        ("purchase_price", MONEY),
    ),
    "stock_counts": _schema(
        ("book_id", T.StringType()),
        ("counted_on", T.DateType()),
        ("counted_qty", T.IntegerType()),
    ),
    "customer_accounts": _schema(
        ("customer_id", T.LongType()),
        ("customer_name", T.StringType()),
        ("birth_date", T.DateType()),
        ("email", T.StringType()),
        ("joined_on", T.DateType()),
    ),
    "sale_headers": _schema(
        ("sale_id", T.LongType()),
        ("employee_id", T.StringType()),
        ("customer_id", T.LongType()),
        ("sale_date", T.DateType()),
        ("created_at", T.TimestampNTZType()),
        ("channel", T.StringType()),
    ),
    "sale_details": _schema(
        ("sale_id", T.LongType()),
        ("line_no", T.IntegerType()),
        ("book_id", T.StringType()),
        ("qty", T.IntegerType()),
    ),
    "purchase_headers": _schema(
        ("purchase_id", T.LongType()),
        ("employee_id", T.StringType()),
        ("supplier_id", T.StringType()),
        ("purchase_date", T.DateType()),
        ("created_at", T.TimestampNTZType()),
    ),
    "purchase_details": _schema(
        ("purchase_id", T.LongType()),
        ("line_no", T.IntegerType()),
        ("book_id", T.StringType()),
        ("qty", T.IntegerType()),
    ),
}

# A change feed carries the changed table's columns plus the image sign
# (+1 new image, -1 old image), the change id and the commit time.
CHANGE_COLUMNS = (
    ("sign", T.IntegerType()),
    ("change_id", T.LongType()),
    ("change_ts", T.TimestampNTZType()),
)

FEEDS: dict[str, str] = {
    "sale_header_changes": "sale_headers",
    "sale_detail_changes": "sale_details",
    "purchase_detail_changes": "purchase_details",
}

for _feed, _table in FEEDS.items():
    SCHEMAS[_feed] = _schema(*[(f.name, f.dataType) for f in SCHEMAS[_table].fields], *CHANGE_COLUMNS)

# Row identity of each table; rows that agree on the key are exact copies.
KEYS: dict[str, tuple[str, ...]] = {
    "publisher_list": ("publisher_id",),
    "staff": ("employee_id",),
    "supplier_list": ("supplier_id",),
    "book_catalog": ("book_id",),
    "book_price_history": ("book_id", "valid_from"),
    "stock_counts": ("book_id", "counted_on"),
    "customer_accounts": ("customer_id",),
    "sale_headers": ("sale_id",),
    "sale_details": ("sale_id", "line_no"),
    "purchase_headers": ("purchase_id",),
    "purchase_details": ("purchase_id", "line_no"),
    "sale_header_changes": ("change_id", "sign"),
    "sale_detail_changes": ("change_id", "sign"),
    "purchase_detail_changes": ("change_id", "sign"),
}

# Nullable columns the maintenance jobs add to entity tables, all NULL until filled.
DERIVED_COLUMNS: dict[str, tuple[tuple[str, T.DataType], ...]] = {
    "supplier_list": (("total_units", T.LongType()), ("total_amount", TOTAL_MONEY)),
    "customer_accounts": (("invoice_count", T.LongType()), ("invoice_total", TOTAL_MONEY)),
    "sale_headers": (("item_count", T.LongType()),),
    "staff": (("invoice_count", T.LongType()),),
    "sale_details": (("unit_price", MONEY),),
}
