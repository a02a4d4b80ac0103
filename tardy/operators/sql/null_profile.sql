-- null_profile: reference result in DuckDB SQL over the raw tables, fan-out joins materialised.
SELECT 'shop_orders' AS table_name, column_name, n_rows - non_null AS null_count,
       CASE WHEN n_rows > 0 THEN 100.0::DOUBLE * (n_rows - non_null) / n_rows END AS null_pct
FROM (UNPIVOT (SELECT count(*) AS n_rows_, count(COLUMNS(*)) FROM shop_orders) ON COLUMNS(* EXCLUDE (n_rows_)) INTO NAME column_name VALUE non_null)
CROSS JOIN (SELECT count(*) AS n_rows FROM shop_orders)
UNION ALL
SELECT 'order_items' AS table_name, column_name, n_rows - non_null AS null_count,
       CASE WHEN n_rows > 0 THEN 100.0::DOUBLE * (n_rows - non_null) / n_rows END AS null_pct
FROM (UNPIVOT (SELECT count(*) AS n_rows_, count(COLUMNS(*)) FROM order_items) ON COLUMNS(* EXCLUDE (n_rows_)) INTO NAME column_name VALUE non_null)
CROSS JOIN (SELECT count(*) AS n_rows FROM order_items)
UNION ALL
SELECT 'order_reviews' AS table_name, column_name, n_rows - non_null AS null_count,
       CASE WHEN n_rows > 0 THEN 100.0::DOUBLE * (n_rows - non_null) / n_rows END AS null_pct
FROM (UNPIVOT (SELECT count(*) AS n_rows_, count(COLUMNS(*)) FROM order_reviews) ON COLUMNS(* EXCLUDE (n_rows_)) INTO NAME column_name VALUE non_null)
CROSS JOIN (SELECT count(*) AS n_rows FROM order_reviews)
UNION ALL
SELECT 'order_payments' AS table_name, column_name, n_rows - non_null AS null_count,
       CASE WHEN n_rows > 0 THEN 100.0::DOUBLE * (n_rows - non_null) / n_rows END AS null_pct
FROM (UNPIVOT (SELECT count(*) AS n_rows_, count(COLUMNS(*)) FROM order_payments) ON COLUMNS(* EXCLUDE (n_rows_)) INTO NAME column_name VALUE non_null)
CROSS JOIN (SELECT count(*) AS n_rows FROM order_payments)
UNION ALL
SELECT 'shoppers' AS table_name, column_name, n_rows - non_null AS null_count,
       CASE WHEN n_rows > 0 THEN 100.0::DOUBLE * (n_rows - non_null) / n_rows END AS null_pct
FROM (UNPIVOT (SELECT count(*) AS n_rows_, count(COLUMNS(*)) FROM shoppers) ON COLUMNS(* EXCLUDE (n_rows_)) INTO NAME column_name VALUE non_null)
CROSS JOIN (SELECT count(*) AS n_rows FROM shoppers)
UNION ALL
SELECT 'products' AS table_name, column_name, n_rows - non_null AS null_count,
       CASE WHEN n_rows > 0 THEN 100.0::DOUBLE * (n_rows - non_null) / n_rows END AS null_pct
FROM (UNPIVOT (SELECT count(*) AS n_rows_, count(COLUMNS(*)) FROM products) ON COLUMNS(* EXCLUDE (n_rows_)) INTO NAME column_name VALUE non_null)
CROSS JOIN (SELECT count(*) AS n_rows FROM products)
UNION ALL
SELECT 'sellers' AS table_name, column_name, n_rows - non_null AS null_count,
       CASE WHEN n_rows > 0 THEN 100.0::DOUBLE * (n_rows - non_null) / n_rows END AS null_pct
FROM (UNPIVOT (SELECT count(*) AS n_rows_, count(COLUMNS(*)) FROM sellers) ON COLUMNS(* EXCLUDE (n_rows_)) INTO NAME column_name VALUE non_null)
CROSS JOIN (SELECT count(*) AS n_rows FROM sellers)
UNION ALL
SELECT 'geolocation' AS table_name, column_name, n_rows - non_null AS null_count,
       CASE WHEN n_rows > 0 THEN 100.0::DOUBLE * (n_rows - non_null) / n_rows END AS null_pct
FROM (UNPIVOT (SELECT count(*) AS n_rows_, count(COLUMNS(*)) FROM geolocation) ON COLUMNS(* EXCLUDE (n_rows_)) INTO NAME column_name VALUE non_null)
CROSS JOIN (SELECT count(*) AS n_rows FROM geolocation)
