-- category_analysis: reference result in DuckDB SQL over the raw tables, fan-out joins materialised.
WITH items_parsed AS (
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
rolled AS (
    SELECT
        product_category_name,
        sum(CAST(total_revenue AS DECIMAL(38,3))) AS revenue,
        avg(average_review_score) AS average_review_score,
        sum(total_sales) AS total_sales,
        count(*) AS total_products,
        count_if(product_segment = 'High Revenue & High Review') AS high_revenue_high_review,
        count_if(product_segment = 'High Revenue but Low Review') AS high_revenue_low_review,
        count_if(product_segment = 'Low Revenue but High Review') AS low_revenue_high_review,
        count_if(product_segment = 'Low Revenue & Low Review') AS low_revenue_low_review
    FROM segments
    WHERE product_category_name IS NOT NULL
    GROUP BY product_category_name
),
categories AS (
    SELECT
        product_category_name,
        CAST(revenue AS DOUBLE) AS total_category_revenue,
        average_review_score,
        CAST(total_sales AS BIGINT) AS total_sales,
        total_products,
        CASE WHEN sum(revenue) OVER () <> 0 THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END AS revenue_share,
        CASE WHEN total_sales <> 0 THEN CAST(revenue AS DOUBLE) / total_sales END AS revenue_per_sale,
        high_revenue_high_review / total_products AS star_share,
        high_revenue_low_review / total_products AS risky_share,
        low_revenue_low_review / total_products AS low_value_share,
        low_revenue_high_review / total_products AS opportunity_share,
        low_revenue_low_review / total_products AS risky_product_pct,
        high_revenue_high_review / total_products AS star_product_pct,
        high_revenue_high_review, high_revenue_low_review, low_revenue_high_review, low_revenue_low_review
    FROM rolled
)
SELECT product_category_name, total_category_revenue, average_review_score, total_sales, total_products, revenue_share, revenue_per_sale, star_share, risky_share, low_value_share, opportunity_share, risky_product_pct, star_product_pct FROM categories
