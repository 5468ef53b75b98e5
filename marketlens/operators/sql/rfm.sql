WITH 
v AS (SELECT * FROM purchases WHERE status IS DISTINCT FROM 'Cancelled'),
lat AS (SELECT MAX(created_at) AS latest FROM v),
r AS (SELECT customer_id, floor((epoch_us(MAX(lat.latest)) - epoch_us(MAX(created_at))) / 86400000000)::BIGINT AS recency, COUNT(*)::BIGINT AS frequency,
             CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS monetary FROM v CROSS JOIN lat GROUP BY customer_id) SELECT * FROM r
