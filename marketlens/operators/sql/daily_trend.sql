WITH d AS (SELECT CAST(created_at AS DATE) AS order_date, CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue, COUNT(*)::BIGINT AS order_count
       FROM purchases WHERE status IS DISTINCT FROM 'Cancelled' GROUP BY 1),
x AS (SELECT *, ROW_NUMBER() OVER (ORDER BY order_date) - 1 AS idx FROM d),
t AS (SELECT COUNT(*)::BIGINT AS days,
             CASE WHEN COUNT(*) >= 2 THEN COALESCE(regr_slope(revenue, idx), 0.0) ELSE 0.0 END AS revenue_slope,
             CASE WHEN COUNT(*) >= 2 THEN COALESCE(regr_intercept(revenue, idx), 1000.0) ELSE 1000.0 END AS revenue_intercept,
             CASE WHEN COUNT(*) >= 2 THEN COALESCE(regr_slope(order_count, idx), 0.0) ELSE 0.0 END AS orders_slope,
             CASE WHEN COUNT(*) >= 2 THEN COALESCE(regr_intercept(order_count, idx), 10.0) ELSE 10.0 END AS orders_intercept FROM x) SELECT * FROM t
