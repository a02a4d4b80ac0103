-- item_reviews: reference result in DuckDB SQL over the raw tables, fan-out joins materialised.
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
)
SELECT * FROM item_reviews
