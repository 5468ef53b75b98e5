WITH v AS (SELECT * FROM purchases WHERE status IS DISTINCT FROM 'Cancelled'),
     w AS (SELECT order_id FROM v WHERE created_at > (SELECT MAX(created_at) FROM v) - INTERVAL 30 DAY),
     u AS (SELECT product_id, SUM(quantity)::BIGINT AS units FROM order_lines WHERE order_id IN (SELECT order_id FROM w) GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY units DESC, u.product_id) AS INTEGER) AS rank, u.product_id, p.name, p.category, units
FROM u JOIN products p ON p.product_id = u.product_id ORDER BY units DESC, u.product_id LIMIT 5
