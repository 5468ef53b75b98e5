WITH d AS (SELECT CAST(created_at AS DATE) AS order_date, CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue, COUNT(*)::BIGINT AS order_count
       FROM purchases WHERE status IS DISTINCT FROM 'Cancelled' GROUP BY 1),
x AS (SELECT *, ROW_NUMBER() OVER (ORDER BY order_date) - 1 AS idx FROM d),
n AS (SELECT COUNT(*) AS n FROM x),
tr AS (SELECT x.* FROM x, n WHERE idx < n.n - 30),
f AS (SELECT CASE WHEN COUNT(*) >= 2 THEN COALESCE(regr_slope(revenue, idx), 0.0) ELSE 0.0 END AS rs,
             CASE WHEN COUNT(*) >= 2 THEN COALESCE(regr_intercept(revenue, idx), 1000.0) ELSE 1000.0 END AS ri,
             CASE WHEN COUNT(*) >= 2 THEN COALESCE(regr_slope(order_count, idx), 0.0) ELSE 0.0 END AS os,
             CASE WHEN COUNT(*) >= 2 THEN COALESCE(regr_intercept(order_count, idx), 10.0) ELSE 10.0 END AS oi FROM tr),
te AS (SELECT x.* FROM x, n WHERE idx >= n.n - 30),
e AS (SELECT COUNT(*)::BIGINT AS k, SUM(abs(ri + rs * idx - revenue)) AS re, SUM(revenue) AS ra,
             SUM(abs(oi + os * idx - order_count)) AS oe, SUM(order_count::DOUBLE) AS oa FROM te, f)
SELECT 'revenue' AS measure, k AS held_out_days,
       CASE WHEN n.n > 30 AND COALESCE(ra, 0) <> 0 THEN GREATEST(0.0, 100.0 * (1.0 - re / ra)) ELSE 0.0 END AS accuracy FROM e, n
UNION ALL
SELECT 'orders', k, CASE WHEN n.n > 30 AND COALESCE(oa, 0) <> 0 THEN GREATEST(0.0, 100.0 * (1.0 - oe / oa)) ELSE 0.0 END FROM e, n
