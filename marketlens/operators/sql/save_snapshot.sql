SELECT 'users' AS table_name, COUNT(*)::BIGINT AS row_count FROM users
UNION ALL SELECT 'sellers', COUNT(*) FROM sellers UNION ALL SELECT 'buyers', COUNT(*) FROM buyers
UNION ALL SELECT 'products', COUNT(*) FROM products UNION ALL SELECT 'purchases', COUNT(*) FROM purchases
UNION ALL SELECT 'order_lines', COUNT(*) FROM order_lines UNION ALL SELECT 'reviews', COUNT(*) FROM reviews
