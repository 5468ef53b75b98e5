SELECT l.vendor_id, COUNT(*)::BIGINT AS line_count,
       100.0 * COUNT(*) FILTER (WHERE o.status = 'Delivered') / COUNT(*) AS fulfillment_rate,
       100.0 * COUNT(*) FILTER (WHERE o.status IN ('Returned', 'Refunded')) / COUNT(*) AS return_rate
FROM order_lines l JOIN purchases o ON o.order_id = l.order_id GROUP BY 1
