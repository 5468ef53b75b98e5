SELECT l.* FROM order_lines l WHERE l.order_id IN (SELECT order_id FROM purchases WHERE status IS DISTINCT FROM 'Cancelled')
