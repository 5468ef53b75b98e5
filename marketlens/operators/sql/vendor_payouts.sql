WITH a AS (SELECT l.vendor_id, strftime(o.created_at, '%Y-%m') AS month, o.status, l.quantity * CAST(l.price_per_unit AS DECIMAL(18,2)) AS amount
           FROM order_lines l JOIN purchases o ON o.order_id = l.order_id WHERE o.status IS DISTINCT FROM 'Cancelled'),
t AS (SELECT vendor_id, month, COALESCE(SUM(amount), 0)::DOUBLE AS sales,
             COALESCE(SUM(amount) FILTER (status IN ('Returned', 'Refunded')), 0)::DOUBLE AS refunded,
             COALESCE(SUM(amount) FILTER (status IN ('Pending', 'Shipped')), 0)::DOUBLE AS pending,
             COALESCE(SUM(amount) FILTER (status = 'Delivered'), 0)::DOUBLE AS delivered
      FROM a GROUP BY ALL)
SELECT t.*, delivered * commission_percentage / 100 AS commission, delivered - delivered * commission_percentage / 100 AS payout
FROM t JOIN sellers s ON s.vendor_id = t.vendor_id
