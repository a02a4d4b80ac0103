-- risky_product_cause: reference result in DuckDB SQL over the raw tables.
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
order_products AS (
    SELECT
        i.*,
        p.product_category_name, p.product_name_length, p.product_description_length, p.product_photos_qty,
        p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
    FROM items_parsed i LEFT JOIN products p ON i.product_id = p.product_id
),
item_reviews AS (
    SELECT op.*, r.review_score
    FROM order_products op LEFT JOIN order_reviews r ON op.order_id = r.order_id
),
metrics AS (
    SELECT
        product_id,
        coalesce(CAST(sum(CAST(price AS DECIMAL(18,3)) + CAST(freight_value AS DECIMAL(18,3))) AS DOUBLE), 0.0) AS total_revenue,
        avg(review_score) AS average_review_score,
        count(order_id) AS total_sales,
        CAST(sum(CAST(price AS DECIMAL(18,3))) AS DOUBLE) / count(price) AS average_price
    FROM item_reviews
    WHERE product_id IS NOT NULL
    GROUP BY product_id
),
first_lines AS (
    SELECT product_id, price, row_number() OVER (PARTITION BY product_id ORDER BY order_id, price) AS rn
    FROM items_parsed
    WHERE product_id IS NOT NULL
),
thresholds AS (
    SELECT median(total_revenue) AS revenue_threshold, avg(average_review_score) AS review_threshold
    FROM metrics
),
segments AS (
    SELECT
        m.product_id, m.total_revenue, m.average_review_score, m.total_sales, m.average_price,
        p.product_category_name, fl.price,
        CASE
            WHEN m.total_revenue >= t.revenue_threshold AND coalesce(m.average_review_score >= t.review_threshold, false) THEN 'High Revenue & High Review'
            WHEN m.total_revenue >= t.revenue_threshold THEN 'High Revenue but Low Review'
            WHEN coalesce(m.average_review_score >= t.review_threshold, false) THEN 'Low Revenue but High Review'
            ELSE 'Low Revenue & Low Review'
        END AS product_segment
    FROM metrics m
    CROSS JOIN thresholds t
    LEFT JOIN products p ON m.product_id = p.product_id
    LEFT JOIN first_lines fl ON m.product_id = fl.product_id AND fl.rn = 1
),
reviewed AS (
    SELECT product_id, count(*) AS review_rows, count(*) FILTER (delivery_delay_days <= 0) AS on_time_rows,
        avg(review_score) FILTER (delivery_delay_days <= 0) AS on_time_review_score
    FROM item_reviews LEFT JOIN orders_timed USING (order_id)
    WHERE review_score IS NOT NULL
    GROUP BY product_id
)
SELECT product_id, product_category_name, total_revenue, average_review_score,
    coalesce(review_rows, 0) AS review_rows, coalesce(on_time_rows, 0) AS on_time_rows, on_time_review_score,
    CASE WHEN on_time_review_score >= review_threshold THEN 'delivery' WHEN on_time_review_score IS NULL THEN 'unclear' ELSE 'product' END AS cause
FROM segments CROSS JOIN thresholds LEFT JOIN reviewed USING (product_id)
WHERE product_segment = 'High Revenue but Low Review'
