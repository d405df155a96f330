"""Reference SQL (DuckDB dialect) for the append and update jobs on versioned tables."""

APPEND_ROWS_SQL = """
SELECT * FROM shop_customers UNION ALL SELECT * FROM shop_customers
"""

UPDATE_WHERE_SQL = """
SELECT id, customer_id, order_date, total_amount,
       CASE WHEN status = 'pending' THEN 'shipped' ELSE status END AS status,
       created_at, updated_at
FROM shop_orders
"""
