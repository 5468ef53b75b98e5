WITH s AS (SELECT COALESCE(SUM(current_stock), 0)::BIGINT AS total_stock, AVG(current_stock) AS mean_stock,
                  COUNT(*) FILTER (WHERE current_stock <= low_stock_threshold)::BIGINT AS low_stock_count FROM products),
     o AS (SELECT COALESCE(SUM(quantity), 0)::BIGINT AS units_out FROM order_lines
           WHERE order_id IN (SELECT order_id FROM purchases WHERE status IS DISTINCT FROM 'Cancelled'))
SELECT total_stock, units_out, total_stock + units_out AS units_in,
       CASE WHEN mean_stock > 0 THEN units_out / mean_stock ELSE 0.0 END AS turnover, low_stock_count FROM s, o
