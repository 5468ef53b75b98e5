SELECT product_id, COUNT(*)::BIGINT AS receipts, SUM(quantity)::BIGINT AS units_received, MAX(received_at) AS last_received_at FROM (SELECT DISTINCT * FROM stock_receipts) GROUP BY 1
