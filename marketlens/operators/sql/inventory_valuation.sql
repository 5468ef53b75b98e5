SELECT COUNT(DISTINCT product_id)::BIGINT AS product_count,
       CAST(COALESCE(SUM(CAST(current_stock AS DECIMAL(20,0)) * CAST(price AS DECIMAL(18,2))), 0) AS DOUBLE) * 0.7 AS stock_value,
       COUNT(*) FILTER (WHERE current_stock <= low_stock_threshold)::BIGINT AS low_stock_count FROM products
