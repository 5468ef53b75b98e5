WITH pl AS (SELECT l.*, o.created_at, o.status, o.payment_method FROM order_lines l JOIN purchases o ON o.order_id = l.order_id WHERE CAST(o.created_at AS DATE) BETWEEN DATE '2026-04-01' AND DATE '2026-06-30'),
x AS (SELECT p.vendor_id, SUM(CAST(quantity AS DECIMAL(20,0)) * CAST(price_per_unit AS DECIMAL(18,2))) AS rev, COUNT(DISTINCT pl.order_id) AS n FROM pl JOIN products p ON p.product_id = pl.product_id GROUP BY 1)
SELECT s.vendor_id, CAST(COALESCE(x.rev, 0) AS DOUBLE) AS revenue, COALESCE(x.n, 0)::BIGINT AS order_count,
       CASE WHEN COALESCE(x.n, 0) = 0 THEN 0.0 ELSE CAST(x.rev AS DOUBLE) / x.n END AS avg_order_value,
       CAST(COALESCE(x.rev, 0) AS DOUBLE) * 0.021 AS est_refunds
FROM sellers s LEFT JOIN x ON x.vendor_id = s.vendor_id
