WITH l AS (SELECT l.product_id, SUM(l.quantity) AS q FROM order_lines l JOIN purchases o ON o.order_id = l.order_id
           WHERE CAST(o.created_at AS DATE) BETWEEN DATE '2026-04-01' AND DATE '2026-06-30' AND o.status IS DISTINCT FROM 'Cancelled' GROUP BY 1),
r AS (SELECT product_id, SUM(quantity) AS q FROM (SELECT DISTINCT * FROM stock_receipts
      WHERE CAST(received_at AS DATE) BETWEEN DATE '2026-04-01' AND DATE '2026-06-30') GROUP BY 1),
t AS (SELECT vendor_id, COUNT(low_stock_threshold) = 0 AS bare FROM products GROUP BY 1),
p AS (SELECT p.*, COALESCE(l.q, 0) AS units_out, COALESCE(r.q, 0) AS units_in,
             COALESCE(current_stock <= CASE WHEN bare THEN 25 ELSE low_stock_threshold END, FALSE) AS low
      FROM products p JOIN t ON t.vendor_id = p.vendor_id LEFT JOIN l ON l.product_id = p.product_id LEFT JOIN r ON r.product_id = p.product_id)
SELECT s.vendor_id, COUNT(p.product_id) AS product_count, COALESCE(SUM(current_stock * 0.7 * price), 0)::DOUBLE AS stock_value,
       COUNT(*) FILTER (low) AS low_stock_count, COALESCE(SUM(current_stock - units_in + units_out), 0)::BIGINT AS opening,
       COALESCE(SUM(units_in), 0)::BIGINT AS units_in, COALESCE(SUM(units_out), 0)::BIGINT AS units_out,
       COALESCE(SUM(current_stock), 0)::BIGINT AS closing,
       COALESCE((LIST('SKU #' || p.product_id || ' (' || p.name || ') needs restocking soon. Current count: ' || current_stock || '.'
                      ORDER BY p.product_id) FILTER (low))[1:4], []) AS alerts
FROM sellers s LEFT JOIN p ON p.vendor_id = s.vendor_id GROUP BY 1
