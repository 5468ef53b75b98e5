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
pos AS (SELECT clv FROM p WHERE clv > 0),
st AS (SELECT MIN(clv) AS lo, (MAX(clv) - MIN(clv)) / 30 AS w FROM pos HAVING COUNT(*) > 0),
b0 AS (SELECT clv, lo, w, CASE WHEN w = 0 THEN 1 ELSE CAST(floor((clv - lo) / w) AS INTEGER) + 1 END AS b FROM pos CROSS JOIN st),
b1 AS (SELECT LEAST(GREATEST(CASE WHEN w = 0 THEN 1 WHEN clv < lo + (b - 1) * w THEN b - 1
                                  WHEN clv >= lo + b * w THEN b + 1 ELSE b END, 1), 30) AS bin FROM b0),
c AS (SELECT bin, COUNT(*) AS n FROM b1 GROUP BY 1),
g AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * w AS lower, lo + i * w AS upper FROM st, range(1, 31) r(i))
SELECT g.bin, g.lower, g.upper, COALESCE(c.n, 0)::BIGINT AS customers FROM g LEFT JOIN c ON c.bin = g.bin
