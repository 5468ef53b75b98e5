WITH h AS (SELECT strftime(created_at, '%Y-%m') AS month, CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue, COUNT(*)::BIGINT AS order_count,
             false AS is_projection FROM purchases GROUP BY 1),
l AS (SELECT * FROM h ORDER BY month DESC LIMIT 1),
s AS (SELECT * FROM (VALUES (1, 1.05::DOUBLE, 1.04::DOUBLE), (2, 1.10::DOUBLE, 1.08::DOUBLE), (3, 1.15::DOUBLE, 1.12::DOUBLE)) v(i, rf, of)),
pr AS (SELECT * FROM h UNION ALL
       SELECT strftime(CAST(l.month || '-01' AS DATE) + to_months(s.i), '%Y-%m'), l.revenue * s.rf,
              CAST(trunc(l.order_count * s.of) AS BIGINT), true FROM l CROSS JOIN s)
SELECT month, CASE WHEN NOT is_projection THEN revenue END AS actual,
       CASE WHEN is_projection OR month = (SELECT month FROM l) THEN revenue END AS predicted FROM pr
