"""Reference SQL (DuckDB dialect) stating what the change-capture jobs return.

Tests run these over the same Parquet tables, registered as views under their
table names, and compare row for row with the Spark jobs.
"""


def _int_ok(j: str, path: str) -> str:
    """A JSON field that is absent, null, or an integer fitting in 64 bits."""
    return (
        f"(json_type({j}, '{path}') IS NULL OR json_type({j}, '{path}') = 'NULL' OR "
        f"(json_type({j}, '{path}') IN ('BIGINT', 'UBIGINT') AND "
        f"try_cast(json_extract({j}, '{path}') AS BIGINT) IS NOT NULL))"
    )


def _int_val(j: str, path: str) -> str:
    return (
        f"CASE WHEN json_type({j}, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN try_cast(json_extract({j}, '{path}') AS BIGINT) END"
    )


def _is_int(j: str, path: str) -> str:
    return f"coalesce({_int_val(j, path)} IS NOT NULL, false)"


def _dec_ok(j: str, path: str, p: int, s: int) -> str:
    t = f"json_extract_string({j}, '{path}')"
    return (
        f"(json_type({j}, '{path}') IS NULL OR json_type({j}, '{path}') = 'NULL' OR "
        f"coalesce(try_cast({t} AS DECIMAL({p},{s})) = try_cast({t} AS DECIMAL(38,18)), false))"
    )


def events_sql(topic: str, schema: str, table: str, columns: list[tuple[str, str]]) -> str:
    """Decode with reason for one topic: every non-tombstone record, reason NULL when valid."""
    img = "CASE WHEN op = 'd' THEN NULL ELSE v END"
    typed, oks = [], []
    for name, dtype in columns[1:]:
        path = f"$.after.{name}"
        if dtype == "bigint":
            typed.append(f"{_int_val(img, path)} AS {name}")
            oks.append(_int_ok("v", path))
        elif dtype == "timestamp":
            typed.append(f"make_timestamp({_int_val(img, path)}) AS {name}")
            oks.append(_int_ok("v", path))
        elif dtype.startswith("decimal"):
            p, s = (int(x) for x in dtype[8:-1].split(","))
            typed.append(f"try_cast(json_extract_string({img}, '{path}') AS DECIMAL({p},{s})) AS {name}")
            oks.append(_dec_ok("v", path, p, s))
        else:
            typed.append(f"json_extract_string({img}, '{path}') AS {name}")
    converts = " AND ".join(oks) if oks else "true"
    return f"""
SELECT topic, "partition", "offset", "timestamp", op,
       {_int_val('v', '$.source.lsn')} AS lsn,
       make_timestamp(try_cast(json_extract(v, '$.ts_ms') AS BIGINT) * 1000) AS ts,
       {_int_val('k', '$.id')} AS {columns[0][0]},
       {', '.join(typed)},
       CASE WHEN v IS NULL THEN 'not_json'
            WHEN NOT coalesce(op IN ('r','c','u','d')
                 AND json_extract_string(v, '$.source.schema') = '{schema}'
                 AND json_extract_string(v, '$.source.table') = '{table}'
                 AND {_is_int('v', '$.source.lsn')}
                 AND {_is_int('k', '$.id')}
                 AND CASE WHEN op = 'd'
                     THEN {_is_int('v', '$.before.id')} AND {_int_val('v', '$.before.id')} = {_int_val('k', '$.id')}
                     ELSE {_is_int('v', '$.after.id')} AND {_int_val('v', '$.after.id')} = {_int_val('k', '$.id')} END,
                 false) THEN 'wrong_shape'
            WHEN op <> 'd' AND NOT ({converts}) THEN 'bad_value'
       END AS reason
FROM (
  SELECT *, CASE WHEN json_type(v) = 'OBJECT' THEN json_extract_string(v, '$.op') END AS op
  FROM (
    SELECT topic, "partition", "offset", "timestamp",
           CASE WHEN json_valid(value) THEN value::JSON END AS v,
           CASE WHEN json_valid(key) THEN key::JSON END AS k
    FROM change_events
    WHERE topic = '{topic}' AND value IS NOT NULL
  )
)"""


ORDER_COLUMNS = [
    ("id", "bigint"),
    ("customer_id", "bigint"),
    ("order_date", "timestamp"),
    ("total_amount", "decimal(12,2)"),
    ("status", "string"),
    ("created_at", "timestamp"),
    ("updated_at", "timestamp"),
]
CUSTOMER_COLUMNS = [
    ("id", "bigint"),
    ("first_name", "string"),
    ("last_name", "string"),
    ("email", "string"),
    ("phone", "string"),
    ("created_at", "timestamp"),
    ("updated_at", "timestamp"),
]
PRODUCT_COLUMNS = [
    ("id", "bigint"),
    ("name", "string"),
    ("price", "decimal(10,2)"),
    ("category", "string"),
    ("created_at", "timestamp"),
    ("updated_at", "timestamp"),
]

ORDER_EVENTS_WITH_REASON_SQL = events_sql("cdc.public.orders", "public", "orders", ORDER_COLUMNS)
CUSTOMER_EVENTS_WITH_REASON_SQL = events_sql("cdc.public.customers", "public", "customers", CUSTOMER_COLUMNS)
PRODUCT_EVENTS_WITH_REASON_SQL = events_sql("cdc.public.products", "public", "products", PRODUCT_COLUMNS)

ORDER_EVENTS_SQL = f"""
SELECT "offset", "partition", op, lsn, ts, id, customer_id, order_date, total_amount, status,
       created_at, updated_at
FROM ({ORDER_EVENTS_WITH_REASON_SQL}) WHERE reason IS NULL"""

QUARANTINE_SQL = f"""
SELECT topic, "partition", "offset", reason FROM ({ORDER_EVENTS_WITH_REASON_SQL}) WHERE reason IS NOT NULL
UNION ALL
SELECT topic, "partition", "offset", reason FROM ({CUSTOMER_EVENTS_WITH_REASON_SQL}) WHERE reason IS NOT NULL
UNION ALL
SELECT topic, "partition", "offset", reason FROM ({PRODUCT_EVENTS_WITH_REASON_SQL}) WHERE reason IS NOT NULL"""

ALLOWLIST_SQL = """
SELECT topic, "partition", "offset", "timestamp", key, value FROM change_events
WHERE topic IN ('cdc.public.customers', 'cdc.public.products', 'cdc.public.orders')"""


def current_sql(events_with_reason: str, columns: list[tuple[str, str]]) -> str:
    """Winner per key by (lsn, offset, timestamp); a delete winner drops the key."""
    names = ", ".join(c for c, _ in columns)
    return f"""
SELECT {names} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC, "offset" DESC, "timestamp" DESC) AS rn
  FROM ({events_with_reason}) WHERE reason IS NULL
) WHERE rn = 1 AND op <> 'd'"""


CURRENT_ORDERS_SQL = current_sql(ORDER_EVENTS_WITH_REASON_SQL, ORDER_COLUMNS)
CURRENT_CUSTOMERS_SQL = current_sql(CUSTOMER_EVENTS_WITH_REASON_SQL, CUSTOMER_COLUMNS)
CURRENT_PRODUCTS_SQL = current_sql(PRODUCT_EVENTS_WITH_REASON_SQL, PRODUCT_COLUMNS)

ORDER_REVENUE_BY_YEAR_STATUS_SQL = f"""
SELECT CAST(year(order_date) AS INTEGER) AS order_year, status, count(*) AS orders,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
FROM ({CURRENT_ORDERS_SQL}) GROUP BY ALL"""
