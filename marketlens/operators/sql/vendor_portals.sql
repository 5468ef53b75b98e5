WITH l AS (SELECT p.vendor_id, l.product_id, l.order_id, l.quantity, l.quantity * CAST(l.price_per_unit AS DECIMAL(18,2)) AS amount, o.customer_id, o.created_at
           FROM order_lines l JOIN products p ON p.product_id = l.product_id JOIN purchases o ON o.order_id = l.order_id
           WHERE o.status IS DISTINCT FROM 'Cancelled'),
h AS (SELECT vendor_id, SUM(amount)::DOUBLE AS revenue, COUNT(DISTINCT order_id) AS orders, MAX(created_at) AS latest FROM l GROUP BY 1),
c AS (SELECT l.vendor_id, customer_id, COUNT(DISTINCT order_id) AS orders,
             epoch_us(ANY_VALUE(latest)) - epoch_us(MAX(created_at)) >= 61 * 86400000000 AS lost
      FROM l JOIN h ON h.vendor_id = l.vendor_id WHERE customer_id IS NOT NULL GROUP BY 1, 2),
k AS (SELECT vendor_id, COUNT(*) AS customers, COUNT(*) FILTER (orders > 1) AS back, COUNT(*) FILTER (lost) AS lost FROM c GROUP BY 1),
u AS (SELECT vendor_id, product_id, ROW_NUMBER() OVER (PARTITION BY vendor_id ORDER BY SUM(quantity) DESC, product_id) AS r FROM l GROUP BY 1, 2),
v AS (SELECT p.vendor_id, AVG(rating) AS rating FROM reviews r JOIN products p ON p.product_id = r.product_id GROUP BY 1)
SELECT s.vendor_id, COALESCE(revenue, 0) AS revenue, COALESCE(h.orders, 0) AS order_count, COALESCE(revenue / h.orders, 0) AS avg_order_value,
       COALESCE(customers, 0) AS customers, COALESCE(back, 0) AS returning_customers, COALESCE(lost, 0) AS churned_customers,
       u.product_id AS best_product_id, v.rating AS avg_rating
FROM sellers s LEFT JOIN h ON h.vendor_id = s.vendor_id LEFT JOIN k ON k.vendor_id = s.vendor_id
LEFT JOIN u ON u.vendor_id = s.vendor_id AND u.r = 1 LEFT JOIN v ON v.vendor_id = s.vendor_id
