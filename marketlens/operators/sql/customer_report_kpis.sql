WITH f AS (SELECT customer_id, MIN(created_at) AS fo FROM purchases WHERE status IS DISTINCT FROM 'Cancelled' GROUP BY 1),
 v AS (SELECT * FROM purchases WHERE status IS DISTINCT FROM 'Cancelled'),
 r AS (SELECT customer_id, COUNT(*) AS n FROM v GROUP BY 1),
 tot AS (SELECT COUNT(DISTINCT customer_id) AS t FROM buyers)
SELECT (SELECT COUNT(*) FROM users WHERE role = 'customer')::BIGINT AS total_accounts,
       (SELECT COUNT(*) FROM f WHERE customer_id IN (SELECT customer_id FROM buyers)
          AND fo >= TIMESTAMP '2026-07-06 00:00:00' - INTERVAL 30 DAY AND fo < TIMESTAMP '2026-07-06 00:00:00')::BIGINT AS new_customers,
       CASE WHEN (SELECT t FROM tot) = 0 THEN 0.0
            ELSE 100.0 * (SELECT COUNT(*) FROM r WHERE n > 1) / (SELECT t FROM tot) END AS returning_rate
