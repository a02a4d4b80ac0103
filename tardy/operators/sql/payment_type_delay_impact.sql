-- payment_type_delay_impact: reference result in DuckDB SQL over the raw tables, at order grain.
WITH orders_timed AS (
    SELECT
        order_id,
        CAST(floor((epoch_us(CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_delivered_customer_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END) - epoch_us(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_purchase_timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END)) / 86400000000.0) AS BIGINT)
            - CAST(floor((epoch_us(CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_estimated_delivery_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END) - epoch_us(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_purchase_timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END)) / 86400000000.0) AS BIGINT) AS delivery_delay_days
    FROM shop_orders
),
review_totals AS (
    SELECT order_id, sum(review_score) AS score_sum, count(review_score) AS n_scores FROM order_reviews GROUP BY order_id
),
by_type AS (
    SELECT order_id, payment_type, sum(CAST(payment_value AS DECIMAL(18,3))) AS type_paid
    FROM order_payments WHERE payment_type IS NOT NULL GROUP BY order_id, payment_type
),
joined AS (
    SELECT t.payment_type, t.type_paid, o.delivery_delay_days, coalesce(o.delivery_delay_days > 0, false) AS is_delayed,
           r.score_sum, r.n_scores
    FROM by_type t
    JOIN orders_timed o ON t.order_id = o.order_id
    LEFT JOIN review_totals r ON t.order_id = r.order_id
)
SELECT
    payment_type,
    count(*) AS orders,
    count_if(is_delayed) AS late_orders,
    count_if(is_delayed) / count(*) AS late_share,
    avg(delivery_delay_days) AS avg_delay_days,
    CASE WHEN sum(n_scores) > 0 THEN CAST(sum(score_sum) AS DOUBLE) / sum(n_scores) END AS avg_review_score,
    coalesce(CAST(sum(type_paid) AS DOUBLE), 0.0) AS total_payments
FROM joined
GROUP BY payment_type
