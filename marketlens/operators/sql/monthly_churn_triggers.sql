SELECT month, customers FROM (
  SELECT strftime(created_at + INTERVAL 30 DAY, '%Y-%m') AS month, COUNT(DISTINCT customer_id)::BIGINT AS customers
  FROM purchases WHERE status IS DISTINCT FROM 'Cancelled' GROUP BY 1) ORDER BY month DESC LIMIT 12
