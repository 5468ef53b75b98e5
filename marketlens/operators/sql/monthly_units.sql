SELECT strftime(o.created_at, '%Y-%m') AS month, SUM(l.quantity)::BIGINT AS units
FROM order_lines l JOIN purchases o ON o.order_id = l.order_id GROUP BY 1
