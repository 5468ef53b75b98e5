SELECT vendor_id, COUNT(*)::BIGINT AS line_count, SUM(quantity)::BIGINT AS units, CAST(SUM(CAST(quantity AS DECIMAL(20,0)) * CAST(price_per_unit AS DECIMAL(18,2))) AS DOUBLE) AS revenue FROM order_lines GROUP BY 1
