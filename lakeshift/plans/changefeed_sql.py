"""Reference SQL (DuckDB dialect) for the change-feed jobs."""

from lakeshift.plans.cdc_sql import (
    CUSTOMER_COLUMNS,
    CURRENT_ORDERS_SQL,
    ORDER_COLUMNS,
    ORDER_EVENTS_WITH_REASON_SQL,
    PRODUCT_COLUMNS,
    PRODUCT_EVENTS_WITH_REASON_SQL,
    current_sql,
)
from lakeshift.plans.changelog_sql import ALL_VALID_EVENTS_SQL

PRODUCT_PRICE_HISTORY_SQL = f"""
WITH d AS (
  SELECT id, lsn, arg_min(op, "offset") AS op, arg_min(ts, "offset") AS ts,
         arg_min(price, "offset") AS price
  FROM ({PRODUCT_EVENTS_WITH_REASON_SQL}) WHERE reason IS NULL GROUP BY id, lsn
), s AS (
  SELECT *, lag(price) OVER w AS previous_price, row_number() OVER w AS rn
  FROM d WHERE op <> 'd' WINDOW w AS (PARTITION BY id ORDER BY lsn)
)
SELECT id, lsn, ts AS changed_at, price, CASE WHEN rn > 1 THEN previous_price END AS previous_price
FROM s WHERE rn = 1 OR price IS DISTINCT FROM previous_price"""

ORDERS_AS_OF_SQL = current_sql(
    f"SELECT * FROM ({ORDER_EVENTS_WITH_REASON_SQL}) WHERE ts <= TIMESTAMP '2024-02-15 00:00:00'",
    ORDER_COLUMNS,
)

ORDERS_CHANGED_SINCE_SQL = f"""
WITH e AS (SELECT * FROM ({ORDER_EVENTS_WITH_REASON_SQL}) WHERE reason IS NULL),
p AS (SELECT max(lsn) AS pos FROM e WHERE ts < TIMESTAMP '2024-03-01 00:00:00'),
w AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC, "offset" DESC, "timestamp" DESC) AS rn
  FROM e
)
SELECT CASE WHEN op = 'd' THEN 'delete' ELSE 'upsert' END AS change, id,
       CASE WHEN op <> 'd' THEN customer_id END AS customer_id,
       CASE WHEN op <> 'd' THEN order_date END AS order_date,
       CASE WHEN op <> 'd' THEN total_amount END AS total_amount,
       CASE WHEN op <> 'd' THEN status END AS status,
       CASE WHEN op <> 'd' THEN created_at END AS created_at,
       CASE WHEN op <> 'd' THEN updated_at END AS updated_at
FROM w, p WHERE rn = 1 AND lsn > pos"""


def _after_json(columns):
    parts = []
    for name, dtype in columns:
        if dtype.startswith("decimal"):
            parts.append(f"'{name}': CAST({name} AS VARCHAR)")
        elif dtype == "timestamp":
            parts.append(f"'{name}': epoch_us({name})")
        else:
            parts.append(f"'{name}': {name}")
    return "to_json({" + ", ".join(parts) + "})"


PUBLISH_SNAPSHOT_SQL = f"""
SELECT 'cdc.public.customers' AS topic, to_json({{'id': id}}) AS key, 'r' AS op,
       {_after_json(CUSTOMER_COLUMNS)} AS after FROM shop_customers
UNION ALL
SELECT 'cdc.public.products', to_json({{'id': id}}), 'r', {_after_json(PRODUCT_COLUMNS)} FROM shop_products
UNION ALL
SELECT 'cdc.public.orders', to_json({{'id': id}}), 'r', {_after_json(ORDER_COLUMNS)} FROM shop_orders"""

CAPTURE_ORDER_CHANGES_SQL = f"""
WITH n AS ({CURRENT_ORDERS_SQL}), o AS (SELECT * FROM shop_orders)
SELECT CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op,
       coalesce(n.id, o.id) AS id, n.customer_id, n.order_date, n.total_amount, n.status,
       n.created_at, n.updated_at
FROM o FULL OUTER JOIN n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL
   OR o.customer_id IS DISTINCT FROM n.customer_id OR o.order_date IS DISTINCT FROM n.order_date
   OR o.total_amount IS DISTINCT FROM n.total_amount OR o.status IS DISTINCT FROM n.status
   OR o.created_at IS DISTINCT FROM n.created_at OR o.updated_at IS DISTINCT FROM n.updated_at"""

SNAPSHOT_HANDOFF_SQL = f"""
WITH e AS ({ALL_VALID_EVENTS_SQL}),
p AS (SELECT table_name, max(lsn) FILTER (WHERE op = 'r') AS pos FROM e GROUP BY table_name)
SELECT table_name, count(*) FILTER (WHERE op = 'r') AS snapshot_events,
       count(*) FILTER (WHERE op IN ('c','u','d') AND (pos IS NULL OR lsn > pos)) AS change_events_after,
       count(*) FILTER (WHERE op IN ('c','u','d') AND lsn <= pos) AS overlap_events
FROM e JOIN p USING (table_name) GROUP BY table_name"""
