"""Reference SQL (DuckDB dialect) for the streaming sync's status counts and the seeded lake."""

from lakeshift.plans.cdc_sql import CUSTOMER_EVENTS_WITH_REASON_SQL, CURRENT_ORDERS_SQL

LIVE_STATUS_COUNTS_SQL = f"""
SELECT status, COUNT(*) AS orders, CAST(SUM(total_amount) AS DECIMAL(22,2)) AS revenue
FROM ({CURRENT_ORDERS_SQL}) GROUP BY status
"""

CUSTOMER_LAKE_SEED_SQL = f"""
WITH seed AS (
  SELECT id, first_name, last_name, email, phone, created_at, updated_at,
         'r' AS op, -1::BIGINT AS lsn, -1::BIGINT AS "offset", NULL::TIMESTAMPTZ AS "timestamp"
  FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
           first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
           phone DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
    FROM shop_customers) WHERE rn = 1),
changes AS (
  SELECT id, first_name, last_name, email, phone, created_at, updated_at, op, lsn, "offset", "timestamp"
  FROM ({CUSTOMER_EVENTS_WITH_REASON_SQL}) WHERE reason IS NULL AND op <> 'r'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC, "offset" DESC, "timestamp" DESC NULLS LAST) AS rn
  FROM (SELECT * FROM seed UNION ALL SELECT * FROM changes))
SELECT id, first_name, last_name, email, phone, created_at, updated_at FROM ranked WHERE rn = 1 AND op <> 'd'
"""
