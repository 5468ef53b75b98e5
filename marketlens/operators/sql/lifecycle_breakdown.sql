WITH 
v AS (SELECT * FROM purchases WHERE status IS DISTINCT FROM 'Cancelled'),
lat AS (SELECT MAX(created_at) AS latest FROM v),
r AS (SELECT customer_id, floor((epoch_us(MAX(lat.latest)) - epoch_us(MAX(created_at))) / 86400000000)::BIGINT AS recency, COUNT(*)::BIGINT AS frequency,
             CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS monetary FROM v CROSS JOIN lat GROUP BY customer_id),
k AS (SELECT (SELECT COUNT(DISTINCT customer_id) FROM buyers)::BIGINT AS total_customers,
             COUNT(*) FILTER (WHERE frequency > 1)::BIGINT AS returning_customers,
             COUNT(*) FILTER (WHERE recency > 60)::BIGINT AS churned_customers,
             CAST(SUM(CAST(monetary AS DECIMAL(18,2))) AS DOUBLE) AS spend, COUNT(*) AS nb FROM r)
SELECT v.chart, v.label, v.value FROM (SELECT total_customers, returning_customers, total_customers - returning_customers AS new_customers,
       CASE WHEN total_customers = 0 THEN 0.0 ELSE 100.0 * returning_customers / total_customers END AS retention_rate,
       churned_customers,
       CASE WHEN total_customers = 0 THEN 0.0 ELSE 100.0 * churned_customers / total_customers END AS churn_rate,
       CASE WHEN nb = 0 THEN 0.0 ELSE spend / nb END AS avg_clv FROM k) k2
CROSS JOIN LATERAL (VALUES ('composition', 'New', CAST(k2.new_customers AS DOUBLE)), ('composition', 'Returning', CAST(k2.returning_customers AS DOUBLE)),
                           ('rates', 'Retention', k2.retention_rate), ('rates', 'Churn', k2.churn_rate)) v(chart, label, value)
