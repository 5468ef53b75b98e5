WITH u AS (SELECT SUM(quantity) AS units FROM order_lines WHERE order_id IN (SELECT order_id FROM purchases WHERE status IS DISTINCT FROM 'Cancelled'))
SELECT CAST(trunc((SELECT COUNT(*) FROM buyers) * 0.12::DOUBLE) AS BIGINT) AS customer_growth,
       CASE WHEN units IS NULL THEN 150 ELSE CAST(trunc(units::DOUBLE * 1.15::DOUBLE) AS BIGINT) END AS product_demand,
       CASE WHEN (SELECT COUNT(*) FROM sellers) = 0 THEN 5
            ELSE CAST(trunc((SELECT COUNT(*) FROM sellers) * 1.05::DOUBLE) AS BIGINT) END AS vendor_growth FROM u
