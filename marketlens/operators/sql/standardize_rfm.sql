WITH 
v AS (SELECT * FROM purchases WHERE status IS DISTINCT FROM 'Cancelled'),
lat AS (SELECT MAX(created_at) AS latest FROM v),
r AS (SELECT customer_id, floor((epoch_us(MAX(lat.latest)) - epoch_us(MAX(created_at))) / 86400000000)::BIGINT AS recency, COUNT(*)::BIGINT AS frequency,
             CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS monetary FROM v CROSS JOIN lat GROUP BY customer_id),
s AS (SELECT AVG(recency) AS mr, STDDEV_POP(recency) AS sr, AVG(frequency) AS mf, STDDEV_POP(frequency) AS sf,
             AVG(monetary) AS mm, STDDEV_POP(monetary) AS sm FROM r)
SELECT customer_id,
       CASE WHEN sr > 0 THEN (recency - mr) / sr ELSE 0.0 END AS recency_z,
       CASE WHEN sf > 0 THEN (frequency - mf) / sf ELSE 0.0 END AS frequency_z,
       CASE WHEN sm > 0 THEN (monetary - mm) / sm ELSE 0.0 END AS monetary_z FROM r CROSS JOIN s
