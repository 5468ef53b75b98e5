WITH a AS (SELECT CAST(COALESCE(SUM(CAST(total_amount AS DECIMAL(18,2))), 0) AS DOUBLE) AS gmv, COUNT(*)::BIGINT AS order_count
           FROM purchases WHERE status IS DISTINCT FROM 'Cancelled')
SELECT gmv, gmv * 0.1 AS revenue, gmv * 0.1 * 0.85 AS profit, order_count,
       CASE WHEN order_count = 0 THEN 0.0 ELSE gmv / order_count END AS avg_order_value FROM a
