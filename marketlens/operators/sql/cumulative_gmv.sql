WITH d AS (SELECT CAST(created_at AS DATE) AS order_date, SUM(CAST(total_amount AS DECIMAL(18,2))) AS rev FROM purchases WHERE status IS DISTINCT FROM 'Cancelled' GROUP BY 1)
SELECT order_date, CAST(rev AS DOUBLE) AS revenue,
       CAST(SUM(rev) OVER (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_revenue
FROM d
