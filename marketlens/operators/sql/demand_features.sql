WITH u AS (SELECT product_id, SUM(quantity) AS units FROM order_lines GROUP BY 1)
SELECT p.product_id, p.name AS product_name, p.current_stock, COALESCE(u.units, 10)::BIGINT AS units,
       (floor(COALESCE(u.units, 10) / 12) + 5)::BIGINT AS demand_feature
FROM products p LEFT JOIN u ON u.product_id = p.product_id
