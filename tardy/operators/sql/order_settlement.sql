-- order_settlement: reference result in DuckDB SQL over the raw tables.
WITH lines AS (
    SELECT DISTINCT order_id, order_item_id, CAST(round(price, 2) AS DECIMAL(18, 2)) + CAST(round(freight_value, 2) AS DECIMAL(18, 2)) AS cost FROM order_items
),
payments AS (
    SELECT DISTINCT order_id, payment_sequential, CAST(round(payment_value, 2) AS DECIMAL(18, 2)) AS payment FROM order_payments
),
line_totals AS (SELECT order_id, count(*) AS line_count, sum(cost) AS charged FROM lines GROUP BY order_id),
payment_totals AS (SELECT order_id, count(*) AS payment_count, sum(payment) AS paid FROM payments GROUP BY order_id),
joined AS (
    SELECT order_id, order_status, coalesce(line_count, 0) AS line_count, coalesce(payment_count, 0) AS payment_count,
        CAST(coalesce(charged, 0) AS DECIMAL(18, 2)) AS charged, CAST(coalesce(paid, 0) AS DECIMAL(18, 2)) AS paid
    FROM (SELECT order_id, order_status FROM shop_orders)
    FULL JOIN line_totals USING (order_id) FULL JOIN payment_totals USING (order_id)
)
SELECT *, CAST(paid - charged AS DECIMAL(18, 2)) AS difference,
    CASE WHEN line_count = 0 THEN 'no lines' WHEN payment_count = 0 THEN 'unpaid' WHEN paid = charged THEN 'settled' WHEN paid > charged THEN 'overpaid' ELSE 'underpaid' END AS settlement
FROM joined
