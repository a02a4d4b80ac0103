-- coercion_losses: reference result in DuckDB SQL over the raw tables, fan-out joins materialised.
SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name, count_if(order_purchase_timestamp IS NOT NULL AND (CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_purchase_timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END) IS NULL) AS lost_values FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_approved_at' AS column_name, count_if(order_approved_at IS NOT NULL AND (CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_approved_at, 'T', ' '), '%Y-%m-%d %H:%M:%S') END) IS NULL) AS lost_values FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, count_if(order_delivered_carrier_date IS NOT NULL AND (CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_delivered_carrier_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END) IS NULL) AS lost_values FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_customer_date' AS column_name, count_if(order_delivered_customer_date IS NOT NULL AND (CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_delivered_customer_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END) IS NULL) AS lost_values FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, count_if(order_estimated_delivery_date IS NOT NULL AND (CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_estimated_delivery_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END) IS NULL) AS lost_values FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, count_if(shipping_limit_date IS NOT NULL AND (CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(shipping_limit_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END) IS NULL) AS lost_values FROM order_items
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, count_if(review_creation_date IS NOT NULL AND (CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(review_creation_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END) IS NULL) AS lost_values FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, count_if(review_answer_timestamp IS NOT NULL AND (CASE WHEN regexp_full_match(review_answer_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(review_answer_timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END) IS NULL) AS lost_values FROM order_reviews
