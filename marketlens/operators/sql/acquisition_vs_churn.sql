WITH 
v AS (SELECT * FROM purchases WHERE status IS DISTINCT FROM 'Cancelled'),
lat AS (SELECT MAX(created_at) AS latest FROM v),
act AS (SELECT customer_id, COUNT(*) AS n, CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS spend, MIN(created_at) AS fp, MAX(created_at) AS lp
        FROM v GROUP BY 1),
b AS (SELECT c.customer_id, c.name, COALESCE(a.n, 0)::BIGINT AS frequency, COALESCE(a.spend, 0.0) AS clv,
             a.fp AS first_purchase, a.lp AS last_purchase,
             CASE WHEN a.lp IS NULL THEN 180 ELSE floor((epoch_us(lat.latest) - epoch_us(a.lp)) / 86400000000)::BIGINT END::BIGINT AS recency_days
      FROM buyers c LEFT JOIN act a ON a.customer_id = c.customer_id CROSS JOIN lat),
q AS (SELECT quantile_cont(clv, 0.2) AS q20, quantile_cont(clv, 0.8) AS q80 FROM b WHERE frequency > 0),
t AS (SELECT b.*,
             CASE WHEN last_purchase IS NULL THEN 'High' WHEN recency_days <= 30 THEN 'Low'
                  WHEN recency_days <= 60 THEN 'Medium' ELSE 'High' END AS churn_risk,
             CASE WHEN frequency > 0 AND clv >= q.q80 THEN 'High Value'
                  WHEN frequency > 0 AND clv >= q.q20 THEN 'Medium Value' ELSE 'Low Value' END AS clv_tier
      FROM b CROSS JOIN q),
p AS (SELECT t.*, CASE WHEN clv_tier = 'High Value' THEN 'Premium' WHEN frequency >= 3 THEN 'Regular'
                       WHEN frequency >= 1 THEN 'Occasional' ELSE 'Inactive' END AS segment FROM t),
a AS (SELECT strftime(first_purchase, '%Y-%m') AS month, COUNT(*) AS n FROM p WHERE first_purchase IS NOT NULL GROUP BY 1),
c AS (SELECT strftime(last_purchase + INTERVAL 30 DAY, '%Y-%m') AS month, COUNT(*) AS n FROM p
      WHERE first_purchase IS NOT NULL AND churn_risk = 'High' GROUP BY 1)
SELECT COALESCE(a.month, c.month) AS month, COALESCE(a.n, 0)::BIGINT AS acquired, COALESCE(c.n, 0)::BIGINT AS churned
FROM a FULL JOIN c ON a.month = c.month ORDER BY 1 DESC LIMIT 12
