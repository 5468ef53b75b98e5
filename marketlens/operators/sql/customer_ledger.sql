WITH 
v AS (SELECT * FROM purchases WHERE status IS DISTINCT FROM 'Cancelled'),
lat AS (SELECT MAX(created_at) AS latest FROM v),
act AS (SELECT customer_id, COUNT(*) AS n, CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS spend, MIN(created_at) AS fp, MAX(created_at) AS lp
        FROM v GROUP BY 1),
p AS (SELECT c.customer_id, c.name, COALESCE(a.n, 0)::BIGINT AS frequency, COALESCE(a.spend, 0.0) AS clv, a.lp AS last_purchase
      FROM buyers c LEFT JOIN act a ON a.customer_id = c.customer_id),
t AS (SELECT 'top' AS list, CAST(ROW_NUMBER() OVER (ORDER BY clv DESC, customer_id) AS INTEGER) AS rank, * FROM p),
i AS (SELECT 'inactive' AS list, CAST(ROW_NUMBER() OVER (ORDER BY clv, customer_id) AS INTEGER) AS rank, * FROM p
      WHERE last_purchase IS NULL OR floor((epoch_us(TIMESTAMP '2026-07-06 00:00:00') - epoch_us(last_purchase)) / 86400000000)::BIGINT > 30)
SELECT list, rank, customer_id, name, frequency AS orders, clv AS spend, CAST(last_purchase AS DATE) AS last_active FROM t WHERE rank <= 10
UNION ALL
SELECT list, rank, customer_id, name, frequency, clv, CAST(last_purchase AS DATE) FROM i WHERE rank <= 5
