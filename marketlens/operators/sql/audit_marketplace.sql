SELECT 'sellers.user_id' AS check_name, COUNT(*) AS rows_checked, COUNT(*) FILTER (user_id NOT IN (SELECT user_id FROM users)) AS bad_rows FROM sellers
UNION ALL SELECT 'buyers.user_id', COUNT(*), COUNT(*) FILTER (user_id NOT IN (SELECT user_id FROM users)) FROM buyers
UNION ALL SELECT 'products.vendor_id', COUNT(*), COUNT(*) FILTER (vendor_id NOT IN (SELECT vendor_id FROM sellers)) FROM products
UNION ALL SELECT 'order_lines.vendor_id', COUNT(*), COUNT(*) FILTER (vendor_id NOT IN (SELECT vendor_id FROM sellers)) FROM order_lines
UNION ALL SELECT 'purchases.customer_id', COUNT(*), COUNT(*) FILTER (customer_id NOT IN (SELECT customer_id FROM buyers)) FROM purchases
UNION ALL SELECT 'reviews.customer_id', COUNT(*), COUNT(*) FILTER (customer_id NOT IN (SELECT customer_id FROM buyers)) FROM reviews
UNION ALL SELECT 'order_lines.order_id', COUNT(*), COUNT(*) FILTER (order_id NOT IN (SELECT order_id FROM purchases)) FROM order_lines
UNION ALL SELECT 'order_lines.product_id', COUNT(*), COUNT(*) FILTER (product_id NOT IN (SELECT product_id FROM products)) FROM order_lines
UNION ALL SELECT 'reviews.product_id', COUNT(*), COUNT(*) FILTER (product_id NOT IN (SELECT product_id FROM products)) FROM reviews
UNION ALL SELECT 'purchases.total_amount', COUNT(*), COUNT(*) FILTER (ABS(total_amount - COALESCE(s, 0)) > 0.005)
FROM purchases o LEFT JOIN (SELECT order_id, SUM(quantity * price_per_unit) AS s FROM order_lines GROUP BY 1) l ON l.order_id = o.order_id
