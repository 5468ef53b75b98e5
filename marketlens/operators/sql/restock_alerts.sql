SELECT product_id, 'SKU #' || CAST(product_id AS VARCHAR) || ' (' || name || ') needs restocking soon. Current count: '
       || CAST(current_stock AS VARCHAR) || '.' AS message
FROM products WHERE current_stock <= low_stock_threshold ORDER BY product_id LIMIT 4
