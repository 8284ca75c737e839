"""Declared schemas of the raw star tables, the calendar and the analytical view.

Jobs read with these schemas instead of inferring types, so a column that changes type
upstream fails the read rather than silently changing a result.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


DIM_REGION = _struct(
    ("region_id", StringType()),
    ("region_name", StringType()),
    ("country", StringType()),
    ("zone", StringType()),
)

DIM_CUSTOMERS = _struct(
    ("customer_id", StringType()),
    ("customer_name", StringType()),
    ("email", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("signup_date", DateType()),
    ("customer_segment", StringType()),
)

DIM_PRODUCTS = _struct(
    ("product_id", StringType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("sub_category", StringType()),
    ("unit_price", DoubleType()),
)

FACT_SALES = _struct(
    ("sale_id", StringType()),
    ("date_id", IntegerType()),
    ("customer_id", StringType()),
    ("product_id", StringType()),
    ("region_id", StringType()),
    ("quantity", DoubleType()),
    ("discount", DoubleType()),
    ("total_amount", DoubleType()),
    ("payment_mode", StringType()),
    ("loaded_at", TimestampType()),
)

DIM_DATE = _struct(
    ("date_id", IntegerType()),
    ("date", DateType()),
    ("day", IntegerType()),
    ("month", IntegerType()),
    ("month_name", StringType()),
    ("quarter", IntegerType()),
    ("year", IntegerType()),
    ("is_weekend", BooleanType()),
)

SALES_VIEW = StructType(
    list(FACT_SALES.fields)
    + list(
        _struct(
            ("city", StringType()),
            ("state", StringType()),
            ("customer_segment", StringType()),
            ("category", StringType()),
            ("sub_category", StringType()),
            ("unit_price", DoubleType()),
            ("region_name", StringType()),
            ("zone", StringType()),
            ("date", DateType()),
            ("month_name", StringType()),
            ("quarter", IntegerType()),
            ("year", IntegerType()),
            ("is_weekend", BooleanType()),
        ).fields
    )
)

RAW_TABLES = {
    "dim_region": DIM_REGION,
    "dim_customers": DIM_CUSTOMERS,
    "dim_products": DIM_PRODUCTS,
    "fact_sales": FACT_SALES,
}

# The key that identifies one sales row: rows equal in it are copies of each other.
SALE_KEY = ("sale_id", "loaded_at")

# Calendar span of the shop's sales history, both ends included.
CALENDAR_START = "2022-01-01"
CALENDAR_END = "2024-12-31"
