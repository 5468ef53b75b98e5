SELECT product_id, name, current_stock, low_stock_threshold, CAST(trunc(low_stock_threshold * 1.5::DOUBLE) AS BIGINT) AS reorder_quantity
FROM products
