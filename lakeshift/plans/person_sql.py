"""Reference SQL (DuckDB dialect) for orders and revenue per person."""

from lakeshift.plans.cdc_sql import CURRENT_ORDERS_SQL
from lakeshift.plans.changelog_sql import CUSTOMER_HISTORY_SQL

PERSON_REVENUE_SQL = f"""
WITH RECURSIVE v AS MATERIALIZED (SELECT DISTINCT id, nullif(lower(trim(email)), '') AS email FROM ({CUSTOMER_HISTORY_SQL})),
links AS MATERIALIZED (SELECT DISTINCT a.id AS a, b.id AS b FROM v a JOIN v b ON a.email = b.email AND a.id <> b.id),
reached AS (SELECT DISTINCT id, id AS other FROM v UNION SELECT r.id, l.b FROM reached r JOIN links l ON l.a = r.other),
persons AS (SELECT id, min(other) AS person_id FROM reached GROUP BY id),
spent AS (SELECT customer_id AS id, count(*) AS orders, sum(total_amount) AS revenue FROM ({CURRENT_ORDERS_SQL}) GROUP BY customer_id)
SELECT person_id, count(*) AS accounts, CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders, CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue
FROM persons LEFT JOIN spent USING (id) GROUP BY person_id"""
