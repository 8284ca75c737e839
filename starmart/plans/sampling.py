"""Seeded sampling and defect-injection jobs on the raw tables.

The parameters are those used to damage a clean star the way the shop's raw exports arrive:
about 2% missing amounts, 150 copied customer rows, five prices multiplied by 50, five invalid
prices, recased categories, and weighted discount levels.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import sampling as ops
from starmart.schemas import CALENDAR_END, CALENDAR_START, SALE_KEY
from starmart.sources.tables import load_raw_star

SEED = 42
# Invalid prices written over chosen products, in order.
BAD_PRICES = (-100.0, 0.0, -50.0, 999999.0, 0.0)
# Discount levels and the share of sales drawn at each.
DISCOUNT_LEVELS = (0.0, 0.05, 0.1, 0.15, 0.2, 0.25)
DISCOUNT_WEIGHTS = (0.4, 0.15, 0.15, 0.1, 0.1, 0.1)


def sample_exact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """500 products drawn without replacement."""
    return ops.sample_exact(load_raw_star(spark, raw_dir).products, ["product_id"], 500, SEED)


def inject_nulls(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales with about 2% of amounts blanked."""
    return ops.inject_nulls(load_raw_star(spark, raw_dir).sales, SALE_KEY, "total_amount", 0.02, SEED)


def inject_duplicates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers plus exact copies of 150 chosen rows."""
    return ops.inject_duplicates(load_raw_star(spark, raw_dir).customers, 150, SEED)


def inject_outliers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products with five chosen prices multiplied by 50."""
    return ops.inject_outliers(load_raw_star(spark, raw_dir).products, ["product_id"], "unit_price", 5, SEED, 50.0)


def inject_bad_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products with the invalid prices written over distinct chosen products."""
    return ops.inject_bad_values(load_raw_star(spark, raw_dir).products, ["product_id"], "unit_price", BAD_PRICES, SEED)


def inject_case_noise(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products whose id number ends in 10-15 get upper-case categories, 20-25 lower-case."""
    products = load_raw_star(spark, raw_dir).products
    return ops.inject_case_noise(products, "category", "product_id").select("product_id", "category")


def assign_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A weighted random discount level per sale."""
    sales = load_raw_star(spark, raw_dir).sales
    drawn = ops.assign_category(sales, SALE_KEY, DISCOUNT_LEVELS, SEED, DISCOUNT_WEIGHTS, out="drawn_discount")
    return drawn.select(*SALE_KEY, F.col("drawn_discount").cast("double").alias("drawn_discount"))


def draw_foreign_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A customer id drawn uniformly with replacement for every sale."""
    raw = load_raw_star(spark, raw_dir)
    drawn = ops.draw_foreign_keys(raw.sales.select(*SALE_KEY), SALE_KEY, raw.customers, "customer_id", SEED, "drawn_customer_id")
    return drawn.select(*SALE_KEY, "drawn_customer_id")


def draw_uniform(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A uniform random price on [99, 45000) per product."""
    products = load_raw_star(spark, raw_dir).products
    return ops.draw_uniform(products, ["product_id"], 99.0, 45000.0, SEED, "drawn_price").select("product_id", "drawn_price")


def shuffle_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All sales in a seeded random order, numbered 1..n."""
    return ops.shuffle_rows(load_raw_star(spark, raw_dir).sales, SALE_KEY, SEED)


def draw_quantity_and_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The key of every sale with a whole quantity from 1 to 9 and a day of the calendar, drawn independently."""
    first, last = dt.date.fromisoformat(CALENDAR_START), dt.date.fromisoformat(CALENDAR_END)
    sales = load_raw_star(spark, raw_dir).sales.select(*SALE_KEY)
    return ops.draw_date(ops.draw_whole(sales, SALE_KEY, 1, 9, SEED, "drawn_quantity"), SALE_KEY, first, last, SEED, "drawn_date")


INJECT_CASE_NOISE_SQL = """SELECT product_id,
       CASE WHEN TRY_CAST(right(product_id[2:], 2) AS INTEGER) BETWEEN 10 AND 15 THEN upper(category)
            WHEN TRY_CAST(right(product_id[2:], 2) AS INTEGER) BETWEEN 20 AND 25 THEN lower(category)
            ELSE category END AS category
FROM dim_products"""
