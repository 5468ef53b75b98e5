SELECT category, SUM(current_stock)::BIGINT AS total_stock FROM products WHERE category IS NOT NULL GROUP BY 1
