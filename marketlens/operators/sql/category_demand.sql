SELECT category, SUM(current_stock)::BIGINT AS total_stock, CAST(trunc(SUM(current_stock)::DOUBLE * 1.12::DOUBLE) AS BIGINT) AS projected_demand
FROM products WHERE category IS NOT NULL GROUP BY 1
