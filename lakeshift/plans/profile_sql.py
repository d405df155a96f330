"""Reference SQL (DuckDB dialect) for the profile of the lake's columns."""

from lakeshift.plans import cdc_sql

_TABLES = {
    "customers": (cdc_sql.CURRENT_CUSTOMERS_SQL, cdc_sql.CUSTOMER_COLUMNS),
    "orders": (cdc_sql.CURRENT_ORDERS_SQL, cdc_sql.ORDER_COLUMNS),
    "products": (cdc_sql.CURRENT_PRODUCTS_SQL, cdc_sql.PRODUCT_COLUMNS),
}


def _text(value: str, data_type: str) -> str:
    return f"strftime({value}, '%Y-%m-%d %H:%M:%S.%f')" if data_type == "timestamp" else f"CAST({value} AS VARCHAR)"


LAKE_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, {i} AS position, '{column}' AS column_name, '{kind}' AS data_type, count(*) AS rows, "
    f"count(*) - count({column}) AS nulls, count(DISTINCT {column}) AS distinct_values, "
    f"{_text(f'min({column})', kind)} AS min_value, {_text(f'max({column})', kind)} AS max_value FROM ({current})"
    for table, (current, columns) in _TABLES.items()
    for i, (column, kind) in enumerate(columns, 1)
)
