"""Reference SQL (DuckDB dialect) for the load-rule checks, over the source tables as views."""

CHECK_NOT_NULL_SQL = """
SELECT 'shop_customers' AS table_name, id, 'not_null' AS rule, 'id' AS column_name FROM shop_customers WHERE id IS NULL
UNION ALL SELECT 'shop_customers', id, 'not_null', 'first_name' FROM shop_customers WHERE first_name IS NULL
UNION ALL SELECT 'shop_customers', id, 'not_null', 'last_name' FROM shop_customers WHERE last_name IS NULL
UNION ALL SELECT 'shop_products', id, 'not_null', 'id' FROM shop_products WHERE id IS NULL
UNION ALL SELECT 'shop_products', id, 'not_null', 'name' FROM shop_products WHERE name IS NULL
UNION ALL SELECT 'shop_products', id, 'not_null', 'price' FROM shop_products WHERE price IS NULL
"""

CHECK_UNIQUE_SQL = """
SELECT 'shop_customers' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value,
       'primary_key' AS rule, COUNT(*) AS rows
FROM shop_customers WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'shop_products', 'id', CAST(id AS VARCHAR), 'primary_key', COUNT(*)
FROM shop_products WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'shop_orders', 'id', CAST(id AS VARCHAR), 'primary_key', COUNT(*)
FROM shop_orders WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'shop_customers', 'email', email, 'unique', COUNT(*)
FROM shop_customers WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT o.id, o.customer_id
FROM shop_orders o
WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.id = o.customer_id)
"""

CHECK_TYPE_BOUNDS_SQL = """
SELECT 'shop_customers' AS table_name, id, 'first_name' AS column_name, CAST(length(first_name) AS BIGINT) AS size
FROM shop_customers WHERE length(first_name) > 100
UNION ALL SELECT 'shop_customers', id, 'last_name', length(last_name) FROM shop_customers WHERE length(last_name) > 100
UNION ALL SELECT 'shop_customers', id, 'email', length(email) FROM shop_customers WHERE length(email) > 255
UNION ALL SELECT 'shop_customers', id, 'phone', length(phone) FROM shop_customers WHERE length(phone) > 20
UNION ALL SELECT 'shop_products', id, 'name', length(name) FROM shop_products WHERE length(name) > 255
UNION ALL SELECT 'shop_products', id, 'category', length(category) FROM shop_products WHERE length(category) > 100
UNION ALL SELECT 'shop_orders', id, 'status', length(status) FROM shop_orders WHERE length(status) > 50
"""

CONSTRAINT_AUDIT_SQL = """
WITH dup_customer_id AS (
  SELECT id FROM shop_customers WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1),
dup_email AS (
  SELECT email FROM shop_customers WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1),
dup_product_id AS (
  SELECT id FROM shop_products WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1),
dup_order_id AS (
  SELECT id FROM shop_orders WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
SELECT table_name, id, 'not_null' AS rule, column_name FROM (""" + CHECK_NOT_NULL_SQL + """) n
UNION ALL SELECT 'shop_orders', id, 'not_null', 'id' FROM shop_orders WHERE id IS NULL
UNION ALL SELECT 'shop_customers', id, 'primary_key', 'id' FROM shop_customers WHERE id IN (SELECT id FROM dup_customer_id)
UNION ALL SELECT 'shop_customers', id, 'unique', 'email' FROM shop_customers WHERE email IN (SELECT email FROM dup_email)
UNION ALL SELECT 'shop_products', id, 'primary_key', 'id' FROM shop_products WHERE id IN (SELECT id FROM dup_product_id)
UNION ALL SELECT 'shop_orders', id, 'primary_key', 'id' FROM shop_orders WHERE id IN (SELECT id FROM dup_order_id)
UNION ALL SELECT 'shop_orders', id, 'foreign_key', 'customer_id' FROM (""" + CHECK_FOREIGN_KEY_SQL + """) f
UNION ALL SELECT table_name, id, 'too_long', column_name FROM (""" + CHECK_TYPE_BOUNDS_SQL + """) t
"""

AUDITED_PUBLISH_SQL = f"""
WITH bad AS ({CONSTRAINT_AUDIT_SQL}), customers_left AS (
  SELECT id FROM shop_customers WHERE id NOT IN (SELECT id FROM bad WHERE table_name = 'shop_customers' AND id IS NOT NULL)
)
SELECT * FROM shop_orders
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM bad WHERE table_name = 'shop_orders' AND id IS NOT NULL)
  AND (customer_id IS NULL OR customer_id IN (SELECT id FROM customers_left))
"""
