"""DuckDB statements of the cleaned star and the analytical view, used to test the Spark jobs.

``STAR_CTES`` is a WITH-clause body over the raw tables ``dim_region``, ``dim_customers``,
``dim_products`` and ``fact_sales``.  It defines ``clean_region``, ``clean_customers``,
``clean_products``, ``sales_dedup``, ``sales_repaired``, ``clean_sales``, ``calendar`` and
``sales_view``; a query appends its own final SELECT.
"""

from __future__ import annotations


def title_sql(expr: str) -> str:
    """DuckDB expression: upper-case the first letter of each letter run, lower-case the rest."""
    return (
        "array_to_string(list_transform(regexp_extract_all({e}, '(\\p{{L}}+|\\P{{L}}+)'), "
        "lambda x: CASE WHEN regexp_matches(x, '^\\p{{L}}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '')"
    ).format(e=expr)


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def money_sum_sql(expr: str, rounded: bool) -> str:
    total = f"coalesce(sum(CAST({expr} AS DECIMAL(28,6))), 0)"
    return f"CAST(round_even({total}, 2) AS DOUBLE)" if rounded else f"CAST({total} AS DOUBLE)"


PAYMENT_CASE_SQL = """CASE payment_mode
        WHEN 'credit card' THEN 'Credit Card'
        WHEN 'Credit Card' THEN 'Credit Card'
        WHEN 'COD' THEN 'Cash on Delivery'
        WHEN 'Cash on Delivery' THEN 'Cash on Delivery'
        WHEN 'UPI' THEN 'UPI'
        WHEN 'Debit Card' THEN 'Debit Card'
        WHEN 'Net Banking' THEN 'Net Banking'
    END"""

CALENDAR_SQL = """calendar AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, d AS date,
           CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month,
           strftime(d, '%B') AS month_name, CAST(quarter(d) AS INTEGER) AS quarter,
           CAST(year(d) AS INTEGER) AS year, isodow(d) IN (6, 7) AS is_weekend
    FROM (SELECT CAST(unnest(generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS d)
)"""

PRODUCT_CTES = f"""products_normalized AS (
    SELECT product_id, product_name,
           {title_sql(strip_sql('category'))} AS category,
           {title_sql(strip_sql('sub_category'))} AS sub_category,
           CASE WHEN unit_price > 0 THEN unit_price END AS unit_price
    FROM dim_products
),
category_medians AS (
    SELECT category, quantile_cont(unit_price, 0.5) AS median_price
    FROM products_normalized WHERE unit_price IS NOT NULL GROUP BY category
),
products_imputed AS (
    SELECT p.product_id, p.product_name, p.category, p.sub_category,
           coalesce(p.unit_price, m.median_price) AS unit_price
    FROM products_normalized p LEFT JOIN category_medians m ON p.category = m.category
),
price_cap AS (SELECT quantile_cont(unit_price, 0.99) AS cap FROM products_imputed),
clean_products AS (
    SELECT product_id, product_name, category, sub_category,
           CASE WHEN unit_price > cap THEN cap ELSE unit_price END AS unit_price, cap AS price_cap
    FROM products_imputed, price_cap
)"""

SALES_CTES = f"""sales_dedup AS (SELECT DISTINCT * FROM fact_sales),
quantity_median AS (SELECT quantile_cont(quantity, 0.5) AS median_quantity FROM sales_dedup),
sales_filled AS (
    SELECT sale_id, date_id, customer_id, product_id, region_id,
           coalesce(quantity, median_quantity) AS quantity, discount, total_amount,
           {PAYMENT_CASE_SQL} AS payment_mode, loaded_at
    FROM sales_dedup, quantity_median
),
sales_repaired AS (
    SELECT s.sale_id, s.date_id, s.customer_id, s.product_id, s.region_id, s.quantity, s.discount,
           CASE WHEN s.total_amount IS NOT NULL THEN s.total_amount
                ELSE s.quantity * (CASE WHEN p.product_id IS NULL THEN 0 ELSE p.unit_price END) * (1 - s.discount)
           END AS total_amount,
           s.payment_mode, s.loaded_at
    FROM sales_filled s LEFT JOIN clean_products p ON s.product_id = p.product_id
),
amount_fence AS (
    SELECT q1, q3, q3 - q1 AS iqr, q3 + 3 * (q3 - q1) AS fence
    FROM (SELECT quantile_cont(total_amount, 0.25) AS q1, quantile_cont(total_amount, 0.75) AS q3 FROM sales_repaired)
),
clean_sales AS (
    SELECT sale_id, date_id, customer_id, product_id, region_id, quantity, discount,
           CASE WHEN total_amount > fence THEN fence ELSE total_amount END AS total_amount,
           payment_mode, loaded_at
    FROM sales_repaired, amount_fence
)"""

DIMENSION_CTES = f"""clean_region AS (
    SELECT region_id, {title_sql('region_name')} AS region_name, country, {title_sql('zone')} AS zone
    FROM dim_region
),
clean_customers AS (
    SELECT customer_id,
           {title_sql(strip_sql('customer_name'))} AS customer_name,
           coalesce(email, 'not_provided@mail.com') AS email,
           coalesce({title_sql(strip_sql('city'))}, 'Unknown') AS city,
           state, signup_date, customer_segment
    FROM (SELECT DISTINCT * FROM dim_customers)
)"""

VIEW_CTE = """sales_view AS (
    SELECT s.*, c.city, c.state, c.customer_segment, p.category, p.sub_category, p.unit_price,
           r.region_name, r.zone, d.date, d.month_name, d.quarter, d.year, d.is_weekend
    FROM clean_sales s
    LEFT JOIN clean_customers c ON s.customer_id = c.customer_id
    LEFT JOIN clean_products p ON s.product_id = p.product_id
    LEFT JOIN clean_region r ON s.region_id = r.region_id
    LEFT JOIN calendar d ON s.date_id = d.date_id
)"""

STAR_CTES = ",\n".join([PRODUCT_CTES, SALES_CTES, DIMENSION_CTES, CALENDAR_SQL, VIEW_CTE])


def with_star(select: str) -> str:
    """A full statement: the cleaned-star CTEs followed by ``select``."""
    return f"WITH {STAR_CTES}\n{select}"
