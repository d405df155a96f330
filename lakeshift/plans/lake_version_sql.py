"""Reference SQL (DuckDB dialect) for the jobs over the versioned lake."""

from lakeshift.plans.cdc_sql import CUSTOMER_COLUMNS, CUSTOMER_EVENTS_WITH_REASON_SQL, ORDER_COLUMNS, ORDER_EVENTS_WITH_REASON_SQL, current_sql

LAKE_VERSIONED_SYNC_SQL = f"""
WITH deliveries AS (
  SELECT DISTINCT CAST(date_trunc('month', "timestamp") AS DATE) AS delivery FROM change_events
), changes AS (
  SELECT * FROM ({ORDER_EVENTS_WITH_REASON_SQL}) WHERE reason IS NULL
), states AS (
  SELECT *, row_number() OVER (PARTITION BY delivery, id ORDER BY lsn DESC, "offset" DESC, "timestamp" DESC) AS rn
  FROM deliveries JOIN changes ON "timestamp" < delivery + INTERVAL 1 MONTH
)
SELECT delivery, CAST(year(order_date) AS INTEGER) AS order_year, status, count(*) AS orders,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
FROM states WHERE rn = 1 AND op <> 'd' GROUP BY ALL"""

_BEFORE_RELEASE = "SELECT * FROM ({}) WHERE \"timestamp\" < TIMESTAMP '2024-03-01'"
_ORDERS_THEN = current_sql(_BEFORE_RELEASE.format(ORDER_EVENTS_WITH_REASON_SQL), ORDER_COLUMNS)
_ORDERS_NOW = current_sql(ORDER_EVENTS_WITH_REASON_SQL, ORDER_COLUMNS)
_CUSTOMERS_THEN = current_sql(_BEFORE_RELEASE.format(CUSTOMER_EVENTS_WITH_REASON_SQL), CUSTOMER_COLUMNS)
_CUSTOMERS_NOW = current_sql(CUSTOMER_EVENTS_WITH_REASON_SQL, CUSTOMER_COLUMNS)

RELEASE_ROLLBACK_SQL = f"""
SELECT 'restored' AS stage, * FROM ({_ORDERS_THEN})
UNION ALL
SELECT 'replayed', * FROM ({_ORDERS_NOW})"""


def _status_report(ref: str, orders: str, customers: str) -> str:
    return f"""
SELECT '{ref}' AS ref, o.status, count(*) AS orders, count(c.id) AS with_customer,
       CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS revenue
FROM ({orders}) o LEFT JOIN ({customers}) c ON o.customer_id = c.id GROUP BY o.status"""


BRANCH_SQL_REPORT_SQL = (
    _status_report("main", _ORDERS_THEN, _CUSTOMERS_THEN)
    + "\nUNION ALL"
    + _status_report("experimental_feature", _ORDERS_NOW, _CUSTOMERS_NOW)
)

LAKE_CUSTOMER_ERASURE_SQL = f"""
WITH deliveries AS (
  SELECT DISTINCT CAST(date_trunc('month', "timestamp") AS DATE) AS delivery FROM change_events
), changes AS (
  SELECT * FROM ({CUSTOMER_EVENTS_WITH_REASON_SQL}) WHERE reason IS NULL
), states AS (
  SELECT *, row_number() OVER (PARTITION BY delivery, id ORDER BY lsn DESC, "offset" DESC, "timestamp" DESC) AS rn
  FROM deliveries JOIN changes ON "timestamp" < delivery + INTERVAL 1 MONTH
)
SELECT delivery, {", ".join(c for c, _ in CUSTOMER_COLUMNS)}
FROM states WHERE rn = 1 AND op <> 'd' AND id IN (SELECT id FROM ({_CUSTOMERS_NOW}))"""
