WITH lo AS (SELECT l.*, o.status FROM order_lines l JOIN purchases o ON o.order_id = l.order_id),
 val AS (SELECT vendor_id, SUM(CAST(quantity AS DECIMAL(20,0)) * CAST(price_per_unit AS DECIMAL(18,2))) AS a, SUM(CAST(quantity AS DECIMAL(20,0)) * CAST(price_per_unit AS DECIMAL(18,2))) FILTER (WHERE status IN ('Pending', 'Shipped')) AS op FROM lo WHERE status IS DISTINCT FROM 'Cancelled' GROUP BY 1),
 rr AS (SELECT vendor_id, 100.0 * COUNT(*) FILTER (WHERE status IN ('Returned', 'Refunded')) / COUNT(*) AS r FROM lo GROUP BY 1)
SELECT s.vendor_id, s.business_name, s.owner_name, s.phone, CAST(COALESCE(val.a, 0) AS DOUBLE) AS purchases_value,
       CAST(COALESCE(val.op, 0) AS DOUBLE) * (1.0 - s.commission_percentage / 100) AS payables, COALESCE(rr.r, 0.0) AS return_rate
FROM sellers s LEFT JOIN val ON val.vendor_id = s.vendor_id LEFT JOIN rr ON rr.vendor_id = s.vendor_id
