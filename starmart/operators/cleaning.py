"""Cleaning operators for the raw star.

Each operator is DataFrame -> DataFrame and composes with ``DataFrame.transform``.  Statistics
that steer a step (a median, a cap, a fence) are computed exactly with the distributed
quantile operator and applied as literals, so the cleaning plan itself stays a narrow
projection over the input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import strip_text, title_case
from starmart.operators.materialize import checkpoint
from starmart.operators.quantiles import approx_quantile_values, exact_quantile_values, exact_quantiles

# Raw payment labels and the canonical mode each one stands for; labels not listed here
# (other spellings, other instruments) become NULL.
PAYMENT_LABELS = {
    "credit card": "Credit Card",
    "Credit Card": "Credit Card",
    "COD": "Cash on Delivery",
    "Cash on Delivery": "Cash on Delivery",
    "UPI": "UPI",
    "Debit Card": "Debit Card",
    "Net Banking": "Net Banking",
}

# Values written into missing customer attributes.
CUSTOMER_DEFAULTS = {"city": "Unknown", "email": "not_provided@mail.com"}

PRICE_CAP_QUANTILE = 0.99
IQR_MULTIPLIER = 3.0
# Rows that one task compares or groups.
ROWS_PER_PARTITION = 250_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dealt_by(df: DataFrame, *columns: str) -> DataFrame:
    """The rows, those equal in ``columns`` in one task, which gets about ``ROWS_PER_PARTITION``.

    Grouped where they are read, rows would all be held in the memory of the few tasks that read large files, and spill.
    """
    return df.repartition(1 + df.count() // ROWS_PER_PARTITION, *columns)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one of each set of rows equal in every column (NULL equals NULL)."""
    return dealt_by(df, *df.columns).dropDuplicates()


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL in each named column with its fixed value; present values stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def nullify_invalid(df: DataFrame, col: str, floor: float = 0.0) -> DataFrame:
    """Turn values at or below ``floor`` into NULL."""
    return df.withColumn(col, F.when(F.col(col) > F.lit(floor), F.col(col)))


def map_labels(c: Column | str, mapping: Mapping[str, str] = PAYMENT_LABELS) -> Column:
    """Exact lookup of each label; labels missing from ``mapping`` (and NULL) give NULL."""
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def impute_group_median(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """Fill NULLs of ``col`` with the exact median of its group; an all-NULL group stays NULL."""
    medians = exact_quantiles(df, col, [0.5], by=by).select(*by, F.col("value").alias("_median"))
    filled = df.join(medians, list(by), "left")
    return filled.select(
        *[F.coalesce(F.col(c), F.col("_median")).alias(c) if c == col else F.col(c) for c in df.columns]
    )


def cap_at(df: DataFrame, col: str, cap: float | None) -> DataFrame:
    """Lower values above ``cap`` to it; NULL stays NULL and nothing is raised."""
    if cap is None:
        return df
    return df.withColumn(col, F.when(F.col(col) > F.lit(cap), F.lit(cap)).otherwise(F.col(col)))


def cap_quantile(
    df: DataFrame, col: str, q: float = PRICE_CAP_QUANTILE, approximate: bool = False, cap_col: str = "cap"
) -> DataFrame:
    """Cap ``col`` at its q quantile over all rows and record the cap in ``cap_col``."""
    cap = quantile_value(df, col, q, approximate)
    return cap_at(df, col, cap).withColumn(cap_col, F.lit(cap).cast("double"))


def quantile_value(df: DataFrame, col: str, q: float, approximate: bool = False) -> float | None:
    if approximate:
        return approx_quantile_values(df, col, [q])[0]
    return exact_quantile_values(df, col, [q])[0]


def impute_median(df: DataFrame, col: str) -> tuple[DataFrame, float | None]:
    """Fill NULLs of ``col`` with its exact median over all rows; returns the frame and the median."""
    median = exact_quantile_values(df, col, [0.5])[0]
    if median is None:
        return df, None
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(median))), median


def price_lookup(sales: DataFrame, products: DataFrame, key: str = "product_id", value: str = "unit_price") -> DataFrame:
    """Attach ``matched`` and ``unit_price``: the product's price, 0 for an unknown product.

    A known product whose price is NULL keeps NULL.  Product keys are unique, so the left join
    never adds rows.
    """
    prices = products.select(F.col(key).alias("_pk"), F.col(value).alias("_price"))
    joined = sales.join(prices, sales[key] == prices["_pk"], "left")
    matched = F.col("_pk").isNotNull()
    return joined.select(
        *sales.columns,
        matched.alias("matched"),
        F.when(matched, F.col("_price")).otherwise(F.lit(0.0)).alias(value),
    )


def recompute_amount(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Rebuild NULL ``total_amount`` as quantity x clean price x (1 - discount), unrounded.

    Present amounts are kept even when zero or negative.  Only the rows that need a price are
    joined to the catalogue; the rest pass straight through without a shuffle.
    """
    present = sales.where(F.col("total_amount").isNotNull())
    missing = price_lookup(sales.where(F.col("total_amount").isNull()), products)
    rebuilt = missing.select(
        *[
            (F.col("quantity") * F.col("unit_price") * (F.lit(1.0) - F.col("discount"))).alias(c)
            if c == "total_amount"
            else F.col(c)
            for c in sales.columns
        ]
    )
    return present.unionByName(rebuilt)


def _quartile_fence(df: DataFrame, col: str, k: float, approximate: bool = False) -> dict:
    """q1, q3, iqr and fence = q3 + k x iqr; all None without values."""
    quartiles = approx_quantile_values if approximate else exact_quantile_values
    q1, q3 = quartiles(df, col, [0.25, 0.75])
    if q1 is None:
        return {"q1": None, "q3": None, "iqr": None, "fence": None}
    return {"q1": q1, "q3": q3, "iqr": q3 - q1, "fence": q3 + k * (q3 - q1)}


def iqr_fence_values(df: DataFrame, col: str, k: float = IQR_MULTIPLIER, approximate: bool = False) -> dict:
    """q1, q3, iqr, fence = q3 + k x iqr, and the count of values strictly above the fence."""
    found = _quartile_fence(df, col, k, approximate)
    fence = found["fence"]
    return {**found, "outliers": 0 if fence is None else df.where(F.col(col) > F.lit(fence)).count()}


def iqr_fence(df: DataFrame, col: str, k: float = IQR_MULTIPLIER, approximate: bool = False) -> DataFrame:
    """One-row frame of :func:`iqr_fence_values`."""
    v = iqr_fence_values(df, col, k, approximate)
    return df.sparkSession.createDataFrame(
        [(v["q1"], v["q3"], v["iqr"], v["fence"], v["outliers"])],
        "q1 double, q3 double, iqr double, fence double, outliers bigint",
    )


def cap_iqr(df: DataFrame, col: str, k: float = IQR_MULTIPLIER) -> DataFrame:
    """Lower values above the upper fence q3 + k x iqr to the fence; there is no lower fence."""
    return cap_at(df, col, _quartile_fence(df, col, k)["fence"])


def clean_region(region: DataFrame) -> DataFrame:
    """Title-case region names and zones, keeping surrounding spaces."""
    return region.withColumns({"region_name": title_case("region_name"), "zone": title_case("zone")})


def clean_customers(customers: DataFrame) -> DataFrame:
    """Drop exact copies, strip and title-case names and cities, then fill city and email."""
    deduped = dedup_rows(customers)
    normalized = deduped.withColumns(
        {
            "city": title_case(strip_text("city")),
            "customer_name": title_case(strip_text("customer_name")),
        }
    )
    return fill_constant(normalized, CUSTOMER_DEFAULTS).select(*customers.columns)


def normalize_categories(products: DataFrame) -> DataFrame:
    return products.withColumns(
        {"category": title_case(strip_text("category")), "sub_category": title_case(strip_text("sub_category"))}
    )


def impute_category_price(products: DataFrame) -> DataFrame:
    """Normalise categories, void prices at or below 0, fill gaps with the category median."""
    return impute_group_median(
        nullify_invalid(normalize_categories(products), "unit_price"), "unit_price", ["category"]
    )


def clean_products(products: DataFrame, approximate_cap: bool = False) -> DataFrame:
    """Normalise categories, void invalid prices, impute category medians, cap at the 99th percentile.

    The result carries ``price_cap`` as an extra last column; :func:`drop_cap` removes it.
    """
    imputed = checkpoint(impute_category_price(products))
    cap = quantile_value(imputed, "unit_price", PRICE_CAP_QUANTILE, approximate_cap)
    return cap_at(imputed, "unit_price", cap).withColumn("price_cap", F.lit(cap).cast("double"))


def drop_cap(products: DataFrame) -> DataFrame:
    return products.drop("price_cap")


def repair_deduped_sales(deduped: DataFrame, clean_products_df: DataFrame) -> DataFrame:
    """Canonicalise payment labels, fill quantities, rebuild missing amounts of distinct sales."""
    labelled = deduped.withColumn("payment_mode", map_labels("payment_mode"))
    filled, _ = impute_median(labelled, "quantity")
    return recompute_amount(filled, clean_products_df)


def repair_sales(sales: DataFrame, clean_products_df: DataFrame) -> DataFrame:
    """Dedup, canonicalise payment labels, fill quantities, rebuild missing amounts (before capping)."""
    return repair_deduped_sales(checkpoint(dedup_rows(sales)), clean_products_df)


def clean_sales(sales: DataFrame, clean_products_df: DataFrame) -> DataFrame:
    """Dedup, canonicalise labels, impute quantities, rebuild missing amounts, cap amount outliers."""
    repaired = checkpoint(repair_sales(sales, clean_products_df))
    return cap_iqr(repaired, "total_amount").select(*sales.columns)
