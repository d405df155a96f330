"""Reference SQL (DuckDB dialect) for the tables from the history of orders."""

from lakeshift.plans.cdc_sql import CURRENT_ORDERS_SQL, ORDER_EVENTS_WITH_REASON_SQL

# The change that counts at each log position of an order.
ORDER_STATES_SQL = f"""
SELECT *, lower(trim(status)) AS plain FROM (
  SELECT *, row_number() OVER (PARTITION BY id, lsn ORDER BY "offset" DESC, "timestamp" DESC) AS copy
  FROM ({ORDER_EVENTS_WITH_REASON_SQL}) WHERE reason IS NULL
) WHERE copy = 1"""

ORDER_MILESTONES_SQL = f"""
WITH s AS ({ORDER_STATES_SQL}),
h AS (
  SELECT *, row_number() OVER w AS n, lag(plain) OVER w AS before FROM s
  WHERE op <> 'd' AND lsn > coalesce((SELECT max(lsn) FROM s d WHERE d.id = s.id AND d.op = 'd'), -1)
  WINDOW w AS (PARTITION BY id ORDER BY lsn)
),
e AS (SELECT id, lsn, plain, CASE WHEN op <> 'r' THEN ts END AS begun FROM h WHERE n = 1 OR plain IS DISTINCT FROM before),
f AS (
  SELECT id, plain, begun, row_number() OVER (PARTITION BY id, plain ORDER BY lsn) AS nth,
         row_number() OVER (PARTITION BY id ORDER BY lsn DESC) AS from_end
  FROM e
)
SELECT o.id AS order_id, o.order_date, o.status,
       max(begun) FILTER (WHERE nth = 1 AND plain = 'processing') AS processing_at,
       max(begun) FILTER (WHERE nth = 1 AND plain = 'shipped') AS shipped_at,
       max(begun) FILTER (WHERE nth = 1 AND plain = 'delivered') AS delivered_at,
       max(begun) FILTER (WHERE nth = 1 AND plain = 'cancelled') AS cancelled_at,
       max(begun) FILTER (WHERE from_end = 1) AS status_since
FROM ({CURRENT_ORDERS_SQL}) o JOIN f ON f.id = o.id GROUP BY ALL"""

# States are intervals of log positions here, each joined with the placements that fall into it.
ORDER_CANCELLATION_TRAINING_SQL = f"""
WITH s AS (
  SELECT *, lead(lsn) OVER (PARTITION BY id ORDER BY lsn) AS until FROM ({ORDER_STATES_SQL})
),
p AS (
  SELECT c.id, c.lsn, c.ts, c.customer_id, c.total_amount, lower(trim(o.status)) AS status FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC, "offset" DESC, "timestamp" DESC) AS nth
    FROM ({ORDER_EVENTS_WITH_REASON_SQL}) WHERE reason IS NULL AND op = 'c'
  ) c JOIN ({CURRENT_ORDERS_SQL}) o ON o.id = c.id WHERE nth = 1
),
t AS (
  SELECT p.id, count(*) AS orders, count(*) FILTER (WHERE s.plain = 'cancelled') AS cancelled, sum(s.total_amount) AS amount
  FROM p JOIN s ON s.customer_id = p.customer_id AND s.id <> p.id AND s.op <> 'd' AND s.lsn < p.lsn AND (s.until IS NULL OR s.until >= p.lsn)
  GROUP BY p.id
)
SELECT p.id AS order_id, ts AS placed_at, customer_id, total_amount,
       CASE WHEN customer_id IS NOT NULL THEN coalesce(t.orders, 0) END AS prior_orders,
       CASE WHEN customer_id IS NOT NULL THEN coalesce(t.cancelled, 0) END AS prior_cancelled,
       CASE WHEN customer_id IS NOT NULL THEN CAST(coalesce(t.amount, 0) AS DECIMAL(22,2)) END AS prior_amount,
       CASE WHEN status = 'cancelled' THEN true WHEN status IN ('shipped', 'delivered') THEN false END AS cancelled
FROM p LEFT JOIN t ON t.id = p.id"""
