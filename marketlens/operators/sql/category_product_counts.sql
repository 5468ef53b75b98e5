SELECT category, COUNT(*)::BIGINT AS product_count FROM products WHERE category IS NOT NULL GROUP BY 1
