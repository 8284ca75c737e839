"""Jobs for each cleaning step, over the raw tables of a folder.

These expose the single steps of the star cleaning (dedup, label mapping, imputation, caps,
amount rebuilding) as their own results, so each step can be inspected and tested on its own.
The SQL constants state the same results for DuckDB over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import strip_text, title_case
from starmart.operators import cleaning as ops
from starmart.operators.quantiles import approx_quantile_values, exact_quantiles
from starmart.plans.star import (
    prepared_repaired_sales,
    prepared_sales_dedup,
    prepared_star,
    prepared_view,
)
from starmart.plans.star_sql import PAYMENT_CASE_SQL, strip_sql, title_sql, with_star
from starmart.schemas import SALE_KEY
from starmart.sources.tables import load_raw_star


def dedup_sales_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct raw sales rows: rows repeating another in every column are dropped."""
    return prepared_sales_dedup(spark, raw_dir)


def fill_customer_defaults(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every raw customer row with missing cities and emails filled with fixed defaults."""
    return ops.fill_constant(load_raw_star(spark, raw_dir).customers, ops.CUSTOMER_DEFAULTS)


def nullify_invalid_prices(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product prices at or below zero marked missing."""
    products = load_raw_star(spark, raw_dir).products
    return ops.nullify_invalid(products, "unit_price").select("product_id", "unit_price")


def impute_category_median_price(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Missing or invalid prices filled with the median valid price of the cleaned category."""
    products = load_raw_star(spark, raw_dir).products
    return ops.impute_category_price(products).select("product_id", "category", "unit_price")


def cap_price_quantile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw prices above the 99th percentile of all raw prices lowered to it."""
    products = load_raw_star(spark, raw_dir).products
    return ops.cap_quantile(products, "unit_price", cap_col="price_cap").select("product_id", "unit_price", "price_cap")


def approx_price_cap(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned prices capped at an approximate 99th percentile, for very large catalogues."""
    products = load_raw_star(spark, raw_dir).products
    return ops.clean_products(products, approximate_cap=True).select("product_id", "unit_price", "price_cap")


def normalize_payment_mode(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw payment label and its canonical mode for every distinct sale row."""
    sales = prepared_sales_dedup(spark, raw_dir)
    return sales.select(*SALE_KEY, F.col("payment_mode").alias("payment_mode_raw"), ops.map_labels("payment_mode").alias("payment_mode"))


def impute_median_quantity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct sale rows with missing quantities filled with the median quantity."""
    sales = prepared_sales_dedup(spark, raw_dir)
    filled, median = ops.impute_median(sales, "quantity")
    return filled.select(*SALE_KEY, "quantity", F.lit(median).cast("double").alias("median_quantity"))


def recompute_missing_amounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct sales with missing amounts rebuilt from quantity, clean price and discount."""
    return prepared_repaired_sales(spark, raw_dir).select(*SALE_KEY, "total_amount")


def amount_iqr_fence(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact quartiles, IQR, upper fence q3 + 3 x IQR and outlier count of rebuilt amounts."""
    return ops.iqr_fence(prepared_repaired_sales(spark, raw_dir), "total_amount")


def approx_amount_fence(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The same fence from approximate quartiles, for tables too large for exact ones."""
    return ops.iqr_fence(prepared_repaired_sales(spark, raw_dir), "total_amount", approximate=True)


def cap_amount_iqr(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuilt amounts capped at the upper IQR fence; low and negative amounts kept."""
    return ops.cap_iqr(prepared_repaired_sales(spark, raw_dir), "total_amount").select(*SALE_KEY, "total_amount")


def clean_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Regions with title-cased names and zones."""
    return prepared_star(spark, raw_dir)["dim_region"]


def clean_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers without exact copies, with normalised names and cities and filled defaults."""
    return prepared_star(spark, raw_dir)["dim_customers"]


def clean_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products with normalised categories and imputed, capped prices."""
    return prepared_star(spark, raw_dir)["dim_products"]


def clean_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct sales with canonical labels, filled quantities, rebuilt and capped amounts."""
    return prepared_star(spark, raw_dir)["fact_sales"]


def title_case_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each distinct raw customer name with its stripped, title-cased form."""
    names = load_raw_star(spark, raw_dir).customers.select(F.col("customer_name").alias("raw_name"))
    distinct = names.where(F.col("raw_name").isNotNull()).distinct()
    return distinct.select("raw_name", title_case(strip_text("raw_name")).alias("clean_name"))


def sale_price_lookup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each distinct sale's clean unit price; 0 for products missing from the catalogue."""
    sales = prepared_sales_dedup(spark, raw_dir)
    products = prepared_star(spark, raw_dir)["dim_products"]
    return ops.price_lookup(sales, products).select(*SALE_KEY, "product_id", "matched", "unit_price")


AMOUNT_PROBABILITIES = (0.01, 0.25, 0.5, 0.75, 0.99)


def amount_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact interpolated quantiles of cleaned sale amounts."""
    sales = prepared_star(spark, raw_dir)["fact_sales"]
    out = exact_quantiles(sales, "total_amount", AMOUNT_PROBABILITIES)
    return out.select("p", F.col("value").alias("amount"))


DEDUP_SALES_ROWS_SQL = "SELECT DISTINCT * FROM fact_sales"

FILL_CUSTOMER_DEFAULTS_SQL = """SELECT customer_id, customer_name, coalesce(email, 'not_provided@mail.com') AS email,
       coalesce(city, 'Unknown') AS city, state, signup_date, customer_segment
FROM dim_customers"""

NULLIFY_INVALID_PRICES_SQL = "SELECT product_id, CASE WHEN unit_price > 0 THEN unit_price END AS unit_price FROM dim_products"

IMPUTE_CATEGORY_MEDIAN_PRICE_SQL = with_star("SELECT product_id, category, unit_price FROM products_imputed")

CAP_PRICE_QUANTILE_SQL = """SELECT product_id, CASE WHEN unit_price > cap THEN cap ELSE unit_price END AS unit_price, cap AS price_cap
FROM dim_products, (SELECT quantile_cont(unit_price, 0.99) AS cap FROM dim_products)"""

NORMALIZE_PAYMENT_MODE_SQL = f"""SELECT sale_id, loaded_at, payment_mode AS payment_mode_raw, {PAYMENT_CASE_SQL} AS payment_mode
FROM (SELECT DISTINCT * FROM fact_sales)"""

IMPUTE_MEDIAN_QUANTITY_SQL = with_star(
    "SELECT sale_id, loaded_at, coalesce(quantity, median_quantity) AS quantity, median_quantity "
    "FROM sales_dedup, quantity_median"
)

RECOMPUTE_MISSING_AMOUNTS_SQL = with_star("SELECT sale_id, loaded_at, total_amount FROM sales_repaired")

AMOUNT_IQR_FENCE_SQL = with_star(
    "SELECT q1, q3, iqr, fence, (SELECT count(*) FROM sales_repaired, amount_fence f WHERE total_amount > f.fence) "
    "AS outliers FROM amount_fence"
)

CAP_AMOUNT_IQR_SQL = with_star("SELECT sale_id, loaded_at, total_amount FROM clean_sales")

CLEAN_REGION_SQL = with_star("SELECT * FROM clean_region")
CLEAN_CUSTOMERS_SQL = with_star("SELECT * FROM clean_customers")
CLEAN_PRODUCTS_SQL = with_star("SELECT product_id, product_name, category, sub_category, unit_price FROM clean_products")
CLEAN_SALES_SQL = with_star("SELECT * FROM clean_sales")

TITLE_CASE_NAMES_SQL = f"""SELECT raw_name, {title_sql(strip_sql('raw_name'))} AS clean_name
FROM (SELECT DISTINCT customer_name AS raw_name FROM dim_customers WHERE customer_name IS NOT NULL)"""

SALE_PRICE_LOOKUP_SQL = with_star(
    """SELECT s.sale_id, s.loaded_at, s.product_id, p.product_id IS NOT NULL AS matched,
       CASE WHEN p.product_id IS NULL THEN 0.0 ELSE p.unit_price END AS unit_price
FROM sales_dedup s LEFT JOIN clean_products p ON s.product_id = p.product_id"""
)

AMOUNT_QUANTILES_SQL = with_star(
    """SELECT unnest([0.01, 0.25, 0.5, 0.75, 0.99]) AS p,
       unnest(quantile_cont(total_amount, [0.01, 0.25, 0.5, 0.75, 0.99])) AS amount
FROM clean_sales"""
)
