SELECT strftime(created_at, '%Y-%m') AS month, CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue FROM purchases WHERE status IS DISTINCT FROM 'Cancelled' GROUP BY 1
