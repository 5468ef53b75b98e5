SELECT 'users' AS table_name, COUNT(*)::BIGINT AS row_count, COUNT(*) FILTER (WHERE user_id IS NULL)::BIGINT AS null_key_rows FROM users
UNION ALL SELECT 'sellers', COUNT(*), COUNT(*) FILTER (WHERE vendor_id IS NULL) FROM sellers
UNION ALL SELECT 'buyers', COUNT(*), COUNT(*) FILTER (WHERE customer_id IS NULL) FROM buyers
UNION ALL SELECT 'products', COUNT(*), COUNT(*) FILTER (WHERE product_id IS NULL) FROM products
UNION ALL SELECT 'purchases', COUNT(*), COUNT(*) FILTER (WHERE order_id IS NULL) FROM purchases
UNION ALL SELECT 'order_lines', COUNT(*), COUNT(*) FILTER (WHERE order_id IS NULL) FROM order_lines
UNION ALL SELECT 'reviews', COUNT(*), COUNT(*) FILTER (WHERE review_id IS NULL) FROM reviews
