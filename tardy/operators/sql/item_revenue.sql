-- item_revenue: reference result in DuckDB SQL over the raw tables, fan-out joins materialised.
SELECT order_id, order_item_id, product_id, price + freight_value AS item_revenue FROM order_items
