"""Reference SQL (DuckDB dialect) for the jobs over current lake tables and the landing topic."""

from lakeshift.plans.cdc_sql import CURRENT_CUSTOMERS_SQL, CURRENT_ORDERS_SQL

ORDERS_ENRICHED_SQL = f"""
SELECT o.id, o.customer_id, o.status, o.total_amount, c.first_name, c.last_name, c.email
FROM ({CURRENT_ORDERS_SQL}) o
LEFT JOIN ({CURRENT_CUSTOMERS_SQL}) c ON o.customer_id = c.id
"""

DASHBOARD_REVENUE_SQL = f"""
SELECT o.customer_id, c.last_name, o.status, COUNT(*) AS orders,
       CAST(SUM(o.total_amount) AS DECIMAL(22,2)) AS revenue
FROM ({CURRENT_ORDERS_SQL}) o
LEFT JOIN ({CURRENT_CUSTOMERS_SQL}) c ON o.customer_id = c.id
GROUP BY o.customer_id, c.last_name, o.status
"""

TOPIC_REPLAY_SQL = """
SELECT "offset", key, value, topic, "partition", "timestamp"
FROM relay_messages WHERE topic = 'landing'
"""

EVENT_RETENTION_SQL = """
SELECT "offset", key, value, topic, "partition", "timestamp"
FROM relay_messages
WHERE "timestamp" >= (SELECT max("timestamp") FROM relay_messages) - INTERVAL 24 HOURS
"""

COHORT_RETENTION_SQL = f"""
WITH o AS (
  SELECT customer_id, total_amount, CAST(date_trunc('month', order_date) AS DATE) AS month,
         MIN(CAST(date_trunc('month', order_date) AS DATE)) OVER (PARTITION BY customer_id) AS cohort
  FROM ({CURRENT_ORDERS_SQL}) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), sizes AS (SELECT cohort, COUNT(DISTINCT customer_id) AS n FROM o GROUP BY cohort)
SELECT o.cohort, CAST(datediff('month', o.cohort, month) AS INT), ANY_VALUE(n), COUNT(DISTINCT customer_id), COUNT(*),
       CAST(SUM(total_amount) AS DECIMAL(22,2))
FROM o JOIN sizes ON o.cohort = sizes.cohort GROUP BY o.cohort, month
"""
