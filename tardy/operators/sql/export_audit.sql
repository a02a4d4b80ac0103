-- export_audit: reference result in DuckDB SQL over the raw tables.
WITH checks AS (
    SELECT 'shop_orders' AS table_name, 'repeated row' AS check_name, (SELECT count(*) FROM shop_orders) AS rows_checked, (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS rows_failed
    UNION ALL
    SELECT 'order_items' AS table_name, 'repeated row' AS check_name, (SELECT count(*) FROM order_items) AS rows_checked, (SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS rows_failed
    UNION ALL
    SELECT 'order_reviews' AS table_name, 'repeated row' AS check_name, (SELECT count(*) FROM order_reviews) AS rows_checked, (SELECT count(*) FROM order_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS rows_failed
    UNION ALL
    SELECT 'order_payments' AS table_name, 'repeated row' AS check_name, (SELECT count(*) FROM order_payments) AS rows_checked, (SELECT count(*) FROM order_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS rows_failed
    UNION ALL
    SELECT 'shoppers' AS table_name, 'repeated row' AS check_name, (SELECT count(*) FROM shoppers) AS rows_checked, (SELECT count(*) FROM shoppers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shoppers)) AS rows_failed
    UNION ALL
    SELECT 'products' AS table_name, 'repeated row' AS check_name, (SELECT count(*) FROM products) AS rows_checked, (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS rows_failed
    UNION ALL
    SELECT 'sellers' AS table_name, 'repeated row' AS check_name, (SELECT count(*) FROM sellers) AS rows_checked, (SELECT count(*) FROM sellers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS rows_failed
    UNION ALL
    SELECT 'geolocation' AS table_name, 'repeated row' AS check_name, (SELECT count(*) FROM geolocation) AS rows_checked, (SELECT count(*) FROM geolocation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS rows_failed
    UNION ALL
    SELECT 'order_items', 'order_id', count(order_id), count(*) FILTER (order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) FROM order_items
    UNION ALL
    SELECT 'order_reviews', 'order_id', count(order_id), count(*) FILTER (order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) FROM order_reviews
    UNION ALL
    SELECT 'order_payments', 'order_id', count(order_id), count(*) FILTER (order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) FROM order_payments
    UNION ALL
    SELECT 'shop_orders', 'customer_id', count(customer_id), count(*) FILTER (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)) FROM shop_orders
    UNION ALL
    SELECT 'order_items', 'product_id', count(product_id), count(*) FILTER (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) FROM order_items
    UNION ALL
    SELECT 'order_items', 'seller_id', count(seller_id), count(*) FILTER (seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)) FROM order_items
    UNION ALL
    SELECT 'shoppers', 'customer_zip_code_prefix', count(customer_zip_code_prefix), count(*) FILTER (customer_zip_code_prefix IS NOT NULL AND customer_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL)) FROM shoppers
    UNION ALL
    SELECT 'sellers', 'seller_zip_code_prefix', count(seller_zip_code_prefix), count(*) FILTER (seller_zip_code_prefix IS NOT NULL AND seller_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL)) FROM sellers
)
SELECT *, 100.0 * rows_failed / nullif(rows_checked, 0) AS failed_pct FROM checks
