"""Reference SQL (DuckDB dialect) for the layout jobs and the pruned read."""

from lakeshift.plans.cdc_sql import CURRENT_ORDERS_SQL

CUSTOMERS_BY_YEAR_SQL = """
SELECT CAST(year(created_at AT TIME ZONE 'UTC') AS INTEGER) AS created_year, COUNT(*) AS rows
FROM shop_customers GROUP BY 1
"""

PRODUCTS_BY_CATEGORY_YEAR_SQL = """
SELECT category, CAST(year(created_at AT TIME ZONE 'UTC') AS INTEGER) AS created_year, COUNT(*) AS rows
FROM shop_products GROUP BY 1, 2
"""

ORDERS_BY_YEAR_STATUS_SQL = f"""
SELECT CAST(year(order_date AT TIME ZONE 'UTC') AS INTEGER) AS order_year, status, COUNT(*) AS rows
FROM ({CURRENT_ORDERS_SQL}) GROUP BY 1, 2
"""

PARTITION_PRUNED_READ_SQL = """
SELECT id, customer_id, order_date, total_amount, status, created_at, updated_at
FROM shop_orders
WHERE order_date >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AND order_date < TIMESTAMPTZ '2023-01-01 00:00:00+00'
"""
