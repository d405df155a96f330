"""Reference SQL (DuckDB dialect) for the star schema."""

from lakeshift.plans.cdc_sql import CURRENT_ORDERS_SQL
from lakeshift.plans.changelog_sql import CUSTOMER_HISTORY_SQL

ORDER_FACTS_STAR_SQL = f"""
WITH versions AS ({CUSTOMER_HISTORY_SQL}), orders AS ({CURRENT_ORDERS_SQL}), begun AS (
  SELECT o.id, arg_max(v, v.version_no) AS v
  FROM orders o JOIN versions v ON v.id = o.customer_id AND v.valid_from <= o.order_date GROUP BY o.id
)
SELECT o.id AS order_id, o.customer_id,
       CASE WHEN b.id IS NOT NULL THEN CASE WHEN b.v.valid_to IS NULL OR b.v.valid_to > o.order_date THEN b.v.version_no END
            WHEN o.order_date IS NOT NULL AND o.customer_id IN (SELECT id FROM versions) THEN 1 END AS customer_version,
       CAST(o.order_date AS DATE) AS order_day, o.status, o.total_amount
FROM orders o LEFT JOIN begun b ON b.id = o.id"""
