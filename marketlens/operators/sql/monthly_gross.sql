SELECT strftime(created_at, '%Y-%m') AS month, CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue, COUNT(*)::BIGINT AS order_count FROM purchases GROUP BY 1
