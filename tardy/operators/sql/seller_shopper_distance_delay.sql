-- seller_shopper_distance_delay: reference result in DuckDB SQL over the raw tables, at (order, seller) grain.
WITH points AS (
    SELECT geolocation_zip_code_prefix AS zip_prefix, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng
    FROM geolocation GROUP BY 1
),
orders_timed AS (
    SELECT
        order_id,
        customer_id,
        CAST(floor((epoch_us(CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_delivered_customer_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END) - epoch_us(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_purchase_timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END)) / 86400000000.0) AS BIGINT)
            - CAST(floor((epoch_us(CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_estimated_delivery_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END) - epoch_us(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_purchase_timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END)) / 86400000000.0) AS BIGINT) AS delivery_delay_days
    FROM shop_orders
),
review_totals AS (
    SELECT order_id, sum(review_score) AS score_sum, count(review_score) AS n_scores FROM order_reviews GROUP BY order_id
),
pairs AS (
    SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL
),
located AS (
    SELECT
        p.order_id,
        o.delivery_delay_days,
        coalesce(o.delivery_delay_days > 0, false) AS is_delayed,
        r.score_sum,
        r.n_scores,
        2 * 6371.0 * asin(sqrt(least(
            pow(sin(radians(cp.lat - sp.lat) / 2), 2)
            + cos(radians(sp.lat)) * cos(radians(cp.lat)) * pow(sin(radians(cp.lng - sp.lng) / 2), 2),
            1.0))) AS distance_km
    FROM pairs p
    JOIN orders_timed o ON p.order_id = o.order_id
    LEFT JOIN shoppers c ON o.customer_id = c.customer_id
    LEFT JOIN points cp ON c.customer_zip_code_prefix = cp.zip_prefix
    LEFT JOIN sellers s ON p.seller_id = s.seller_id
    LEFT JOIN points sp ON s.seller_zip_code_prefix = sp.zip_prefix
    LEFT JOIN review_totals r ON p.order_id = r.order_id
),
banded AS (
    SELECT *,
        CASE
            WHEN distance_km > -1 AND distance_km <= 50 THEN '0-50 km'
            WHEN distance_km > 50 AND distance_km <= 200 THEN '50-200 km'
            WHEN distance_km > 200 AND distance_km <= 500 THEN '200-500 km'
            WHEN distance_km > 500 AND distance_km <= 1000 THEN '500-1000 km'
            WHEN distance_km > 1000 AND distance_km <= 2000 THEN '1000-2000 km'
            WHEN distance_km > 2000 THEN '2000+ km'
        END AS distance_band
    FROM located
    WHERE distance_km IS NOT NULL
),
bands(distance_band, band_order) AS (
    VALUES ('0-50 km', 1), ('50-200 km', 2), ('200-500 km', 3), ('500-1000 km', 4), ('1000-2000 km', 5), ('2000+ km', 6)
),
measured AS (
    SELECT
        distance_band,
        count(*) AS pairs,
        count_if(is_delayed) AS late_pairs,
        avg(delivery_delay_days) AS avg_delay_days,
        CASE WHEN sum(n_scores) > 0 THEN CAST(sum(score_sum) AS DOUBLE) / sum(n_scores) END AS avg_review_score,
        avg(distance_km) AS avg_distance_km
    FROM banded GROUP BY distance_band
)
SELECT
    b.distance_band,
    coalesce(m.pairs, 0) AS pairs,
    CASE WHEN m.pairs > 0 THEN m.late_pairs / m.pairs END AS late_share,
    m.avg_delay_days,
    m.avg_review_score,
    m.avg_distance_km
FROM bands b LEFT JOIN measured m ON b.distance_band = m.distance_band
ORDER BY b.band_order
