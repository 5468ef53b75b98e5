WITH d(run, d) AS (VALUES (1, TIMESTAMP '2026-04-16'), (2, TIMESTAMP '2026-07-16')),
a AS (SELECT run, d, customer_id, MAX(created_at) AS last, COUNT(*) AS n FROM purchases, d WHERE created_at <= d GROUP BY ALL),
r AS (SELECT d.run, b.customer_id, COALESCE(n, 0) AS n,
             CASE WHEN last IS NULL THEN 365 ELSE FLOOR(EPOCH(d.d - last) / 86400)::BIGINT END AS recency
      FROM buyers b CROSS JOIN d LEFT JOIN a ON a.customer_id = b.customer_id AND a.run = d.run),
p AS (SELECT run, customer_id, LEAST(1, COALESCE(0.85::DOUBLE * recency / NULLIF(MAX(recency) OVER (PARTITION BY run), 0), 0) + 0.15::DOUBLE / (n + 1)) AS p FROM r),
b AS (SELECT *, CASE WHEN p <= 0.4 THEN 1 WHEN p <= 0.7 THEN 2 ELSE 3 END AS band FROM p)
SELECT x.customer_id, x.p AS before_probability, ['Low', 'Medium', 'High'][x.band] AS before_band,
       y.p AS after_probability, ['Low', 'Medium', 'High'][y.band] AS after_band, y.band - x.band AS band_change
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.run = 1 AND y.run = 2
