"""Reference SQL (DuckDB dialect) for the change-log analytics jobs.

Written the plain way: windows over whole keys and self-joins, which state the
result directly and serve to check the skew-safe Spark versions.
"""

from lakeshift.plans.cdc_sql import (
    CUSTOMER_EVENTS_WITH_REASON_SQL,
    ORDER_EVENTS_WITH_REASON_SQL,
    PRODUCT_EVENTS_WITH_REASON_SQL,
)

ALL_EVENTS_WITH_REASON_SQL = f"""
SELECT 'customers' AS table_name, topic, "partition", "offset", "timestamp", op, lsn, ts, id, reason
FROM ({CUSTOMER_EVENTS_WITH_REASON_SQL})
UNION ALL
SELECT 'products', topic, "partition", "offset", "timestamp", op, lsn, ts, id, reason
FROM ({PRODUCT_EVENTS_WITH_REASON_SQL})
UNION ALL
SELECT 'orders', topic, "partition", "offset", "timestamp", op, lsn, ts, id, reason
FROM ({ORDER_EVENTS_WITH_REASON_SQL})"""

ALL_VALID_EVENTS_SQL = f"SELECT * EXCLUDE (reason) FROM ({ALL_EVENTS_WITH_REASON_SQL}) WHERE reason IS NULL"

DEDUPE_EVENTS_SQL = f"""
SELECT table_name, id, lsn, arg_min(op, "offset") AS op, min("offset") AS first_offset,
       count(*) AS copies
FROM ({ALL_VALID_EVENTS_SQL}) GROUP BY table_name, id, lsn"""

DELETE_MARKERS_SQL = f"""
SELECT table_name, id, lsn AS delete_lsn FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, id
                               ORDER BY lsn DESC, "offset" DESC, "timestamp" DESC) AS rn
  FROM ({ALL_VALID_EVENTS_SQL})
) WHERE rn = 1 AND op = 'd'"""

TOPIC_ACTIVITY_SQL = """
SELECT topic, op, count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM (
  SELECT *, CASE WHEN value IS NULL THEN 'tombstone'
                 WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT'
                      AND json_type(value::JSON, '$.op') = 'VARCHAR'
                 THEN json_extract_string(value::JSON, '$.op') END AS op
  FROM change_events
) GROUP BY topic, op"""

LATE_EVENTS_SQL = f"""
WITH e AS ({ALL_VALID_EVENTS_SQL})
SELECT table_name, id, "offset", lsn, op, newer_lsn FROM (
  SELECT e.*, (SELECT max(b.lsn) FROM e AS b
               WHERE b.table_name = e.table_name AND b.id = e.id
                 AND (b."timestamp" < e."timestamp"
                      OR (b."timestamp" = e."timestamp" AND (b."partition" < e."partition"
                          OR (b."partition" = e."partition" AND b."offset" < e."offset"))))) AS newer_lsn
  FROM e
) WHERE newer_lsn > lsn"""

LAG_BY_DAY_SQL = f"""
SELECT table_name, CAST("timestamp" AS DATE) AS day, count(*) AS events,
       avg(lag) AS avg_lag_s, max(lag) AS max_lag_s, count(*) FILTER (WHERE lag > 3600) AS late_events
FROM (SELECT *, (epoch_us("timestamp") - epoch_us(ts)) / 1000000.0 AS lag FROM ({ALL_VALID_EVENTS_SQL}))
GROUP BY ALL"""

HOT_KEYS_SQL = f"""
SELECT table_name, CAST(rank AS INTEGER) AS rank, id, events, events / total AS share FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY events DESC, id) AS rank,
         sum(events) OVER (PARTITION BY table_name) AS total
  FROM (SELECT table_name, id, count(*) AS events FROM ({ALL_VALID_EVENTS_SQL}) GROUP BY ALL)
) WHERE rank <= 10"""

CHANGE_VOLUME_DAILY_SQL = f"""
WITH base AS (
  SELECT *, CAST("timestamp" AS DATE) AS day,
         row_number() OVER (PARTITION BY topic, key, value
                            ORDER BY "timestamp", "partition", "offset") AS copy_no,
         CASE WHEN json_valid(value) AND json_type(value::JSON, '$.ts_ms') IN ('BIGINT', 'UBIGINT')
              THEN epoch_us("timestamp") - try_cast(json_extract(value::JSON, '$.ts_ms') AS BIGINT) * 1000
         END AS lag_us
  FROM change_events
), q AS (
  SELECT topic, CAST("timestamp" AS DATE) AS day, count(*) AS quarantined
  FROM ({ALL_EVENTS_WITH_REASON_SQL}) WHERE reason IS NOT NULL GROUP BY ALL
), o AS (
  SELECT topic, CAST("timestamp" AS DATE) AS day,
         count(*) FILTER (WHERE op = 'c') AS creates, count(*) FILTER (WHERE op = 'u') AS updates,
         count(*) FILTER (WHERE op = 'd') AS deletes, count(*) FILTER (WHERE op = 'r') AS snapshots
  FROM ({ALL_VALID_EVENTS_SQL}) GROUP BY ALL
), c AS (
  SELECT topic, day, count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS tombstones,
         count(*) FILTER (WHERE copy_no > 1) AS repeats, count(*) FILTER (WHERE lag_us > 3600000000) AS late
  FROM base GROUP BY ALL
)
SELECT c.topic, c.day, records, tombstones, coalesce(quarantined, 0) AS quarantined, repeats, late,
       coalesce(creates, 0) AS creates, coalesce(updates, 0) AS updates,
       coalesce(deletes, 0) AS deletes, coalesce(snapshots, 0) AS snapshots
FROM c LEFT JOIN q USING (topic, day) LEFT JOIN o USING (topic, day)"""

ORDER_STATUS_TRANSITIONS_SQL = f"""
WITH d AS (
  SELECT id, lsn, arg_min(op, "offset") AS op, arg_min(status, "offset") AS status
  FROM ({ORDER_EVENTS_WITH_REASON_SQL}) WHERE reason IS NULL GROUP BY id, lsn
), p AS (
  SELECT *, lag(op) OVER w AS prev_op, lag(status) OVER w AS prev_status,
         lag(lsn) OVER w AS prev_lsn
  FROM d WINDOW w AS (PARTITION BY id ORDER BY lsn)
)
SELECT prev_status AS from_status, status AS to_status, count(*) AS transitions
FROM p WHERE prev_lsn IS NOT NULL AND prev_op <> 'd' AND op <> 'd'
  AND prev_status IS DISTINCT FROM status
GROUP BY ALL"""

CUSTOMER_HISTORY_SQL = f"""
WITH d AS (
  SELECT id, lsn, arg_min(op, "offset") AS op, arg_min(ts, "offset") AS ts,
         arg_min(first_name, "offset") AS first_name, arg_min(last_name, "offset") AS last_name,
         arg_min(email, "offset") AS email, arg_min(phone, "offset") AS phone,
         arg_min(created_at, "offset") AS created_at, arg_min(updated_at, "offset") AS updated_at
  FROM ({CUSTOMER_EVENTS_WITH_REASON_SQL}) WHERE reason IS NULL GROUP BY id, lsn
), s AS (
  SELECT *, lead(ts) OVER w AS next_ts, lead(lsn) OVER w AS next_lsn,
         sum(CASE WHEN op <> 'd' THEN 1 ELSE 0 END) OVER (w ROWS UNBOUNDED PRECEDING) AS version_no
  FROM d WINDOW w AS (PARTITION BY id ORDER BY lsn)
)
SELECT id, CAST(version_no AS INTEGER) AS version_no, first_name, last_name, email, phone,
       created_at, updated_at, ts AS valid_from, next_ts AS valid_to, next_lsn IS NULL AS is_current
FROM s WHERE op <> 'd'"""
