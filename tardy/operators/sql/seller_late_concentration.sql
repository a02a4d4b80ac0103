-- seller_late_concentration: reference result in DuckDB SQL over the raw tables, fan-out joins materialised.
WITH orders_parsed AS (
    SELECT
        order_id,
        customer_id,
        order_status,
        CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_purchase_timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS order_purchase_timestamp,
        CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_approved_at, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS order_approved_at,
        CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_delivered_carrier_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS order_delivered_carrier_date,
        CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_delivered_customer_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS order_delivered_customer_date,
        CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_estimated_delivery_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS order_estimated_delivery_date
    FROM shop_orders
),
orders_days AS (
    SELECT
        *,
        CAST(floor((epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) / 86400000000.0) AS BIGINT) AS order_approval_delay,
        CAST(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0) AS BIGINT) AS delivery_days,
        CAST(floor((epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0) AS BIGINT) AS estimated_delivery_days
    FROM orders_parsed
),
orders_timed AS (
    SELECT
        *,
        delivery_days - estimated_delivery_days AS delivery_delay_days,
        coalesce(delivery_days - estimated_delivery_days > 0, false) AS is_delayed,
        coalesce(delivery_days - estimated_delivery_days < 0, false) AS is_early
    FROM orders_days
),
items_parsed AS (
    SELECT
        order_id,
        order_item_id,
        product_id,
        seller_id,
        CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(shipping_limit_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS shipping_limit_date,
        price,
        freight_value
    FROM order_items
),
order_facts AS (
    SELECT
        o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
        o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
        s.customer_unique_id, s.customer_zip_code_prefix, s.customer_city, s.customer_state,
        i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value,
        o.order_approval_delay, o.delivery_days, o.estimated_delivery_days, o.delivery_delay_days,
        o.is_delayed, o.is_early
    FROM orders_timed o
    LEFT JOIN shoppers s ON o.customer_id = s.customer_id
    LEFT JOIN items_parsed i ON o.order_id = i.order_id
),
wide AS (
    SELECT f.*, r.review_score, p.payment_value
    FROM order_facts f
    LEFT JOIN order_reviews r ON f.order_id = r.order_id
    LEFT JOIN order_payments p ON f.order_id = p.order_id
),
scorecard AS (
    SELECT
        seller_id,
        count(DISTINCT order_id) AS total_orders,
        avg(delivery_delay_days) AS avg_delay_days,
        quantile_cont(delivery_delay_days, 0.5) AS median_delay_days,
        stddev_samp(delivery_delay_days) AS delay_std,
        quantile_cont(delivery_delay_days, 0.9) AS p90_delay,
        100.0::DOUBLE * count_if(is_delayed) / count(*) AS percentage_late_deliveries,
        100.0::DOUBLE - 100.0::DOUBLE * count_if(is_delayed) / count(*) AS on_time_delivery_rate,
        coalesce(CAST(sum(CAST(payment_value AS DECIMAL(18,3))) AS DOUBLE), 0.0) AS total_revenue,
        CAST(sum(CAST(payment_value AS DECIMAL(18,3))) AS DOUBLE) / count(payment_value) AS average_revenue_per_order,
        avg(review_score) AS average_review_score,
        CASE
            WHEN 100.0::DOUBLE * count_if(is_delayed) / count(*) > -1 AND 100.0::DOUBLE * count_if(is_delayed) / count(*) <= 10 THEN 'Low Risk'
            WHEN 100.0::DOUBLE * count_if(is_delayed) / count(*) > 10 AND 100.0::DOUBLE * count_if(is_delayed) / count(*) <= 30 THEN 'Medium Risk'
            WHEN 100.0::DOUBLE * count_if(is_delayed) / count(*) > 30 AND 100.0::DOUBLE * count_if(is_delayed) / count(*) <= 100 THEN 'High Risk'
        END AS seller_risk,
        count_if(is_delayed) AS late_rows
    FROM wide
    WHERE seller_id IS NOT NULL
    GROUP BY seller_id
),
bands(seller_risk, band_order) AS (
    VALUES ('Low Risk', 1), ('Medium Risk', 2), ('High Risk', 3)
),
per_band AS (
    SELECT seller_risk, count(*) AS seller_count, sum(late_rows) AS late_rows
    FROM scorecard WHERE seller_risk IS NOT NULL GROUP BY seller_risk
),
joined AS (
    SELECT b.seller_risk, b.band_order, coalesce(p.seller_count, 0) AS seller_count, CAST(coalesce(p.late_rows, 0) AS BIGINT) AS late_rows
    FROM bands b LEFT JOIN per_band p ON b.seller_risk = p.seller_risk
)
SELECT
    seller_risk,
    seller_count,
    CASE WHEN sum(seller_count) OVER () > 0 THEN seller_count / sum(seller_count) OVER () END AS seller_share,
    late_rows,
    CASE WHEN sum(late_rows) OVER () > 0 THEN late_rows / sum(late_rows) OVER () END AS late_row_share
FROM joined
ORDER BY band_order
