WITH c AS (SELECT CAST(COALESCE(SUM(CAST(quantity AS DECIMAL(20,0)) * CAST(price_per_unit AS DECIMAL(18,2))), 0) AS DOUBLE) AS r FROM order_lines l JOIN purchases o ON o.order_id = l.order_id WHERE CAST(o.created_at AS DATE) BETWEEN DATE '2026-04-01' AND DATE '2026-06-30'),
     p AS (SELECT CAST(COALESCE(SUM(CAST(quantity AS DECIMAL(20,0)) * CAST(price_per_unit AS DECIMAL(18,2))), 0) AS DOUBLE) AS r FROM order_lines l JOIN purchases o ON o.order_id = l.order_id
           WHERE CAST(o.created_at AS DATE) BETWEEN DATE '2026-04-01' - INTERVAL 91 DAY AND DATE '2026-03-31')
SELECT c.r AS current_revenue, p.r AS previous_revenue,
       CASE WHEN p.r <> 0 THEN 100.0 * (c.r - p.r) / p.r END AS growth_pct FROM c, p
