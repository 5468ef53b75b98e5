SELECT CAST(created_at AS DATE) AS order_date, CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue, COUNT(*)::BIGINT AS order_count
FROM purchases WHERE status IS DISTINCT FROM 'Cancelled' GROUP BY 1
