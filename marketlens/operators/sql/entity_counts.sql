SELECT (SELECT COUNT(DISTINCT vendor_id) FROM sellers)::BIGINT AS total_vendors,
       (SELECT COUNT(DISTINCT customer_id) FROM buyers)::BIGINT AS total_customers,
       (SELECT COUNT(DISTINCT product_id) FROM products)::BIGINT AS total_products,
       (SELECT COUNT(DISTINCT order_id) FROM purchases)::BIGINT AS total_orders
