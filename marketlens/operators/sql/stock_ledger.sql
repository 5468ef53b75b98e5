WITH pl AS (SELECT l.*, o.created_at, o.status, o.payment_method FROM order_lines l JOIN purchases o ON o.order_id = l.order_id WHERE CAST(o.created_at AS DATE) BETWEEN DATE '2026-04-01' AND DATE '2026-06-30'),
o AS (SELECT product_id, SUM(quantity) AS q FROM pl WHERE status IS DISTINCT FROM 'Cancelled' GROUP BY 1),
r AS (SELECT product_id, SUM(quantity) AS q FROM (SELECT DISTINCT * FROM stock_receipts
      WHERE CAST(received_at AS DATE) BETWEEN DATE '2026-04-01' AND DATE '2026-06-30') GROUP BY 1)
SELECT p.product_id, (p.current_stock - COALESCE(r.q, 0) + COALESCE(o.q, 0))::BIGINT AS opening,
       COALESCE(r.q, 0)::BIGINT AS units_in, COALESCE(o.q, 0)::BIGINT AS units_out, p.current_stock AS closing,
       p.low_stock_threshold, p.current_stock * 0.7 * p.price AS value_at_cost
FROM products p LEFT JOIN r ON r.product_id = p.product_id LEFT JOIN o ON o.product_id = p.product_id
