SELECT order_id, COUNT(*)::BIGINT AS line_count, CAST(SUM(CAST(quantity AS DECIMAL(20,0)) * CAST(price_per_unit AS DECIMAL(18,2))) AS DOUBLE) AS total_amount FROM order_lines GROUP BY 1
