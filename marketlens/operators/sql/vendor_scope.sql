WITH own AS (SELECT product_id FROM products WHERE vendor_id = 1),
     sl AS (SELECT * FROM order_lines WHERE product_id IN (SELECT product_id FROM own))
SELECT o.order_id, o.customer_id, o.status, o.created_at,
       COUNT(*)::BIGINT AS line_count, CAST(SUM(CAST(quantity AS DECIMAL(20,0)) * CAST(price_per_unit AS DECIMAL(18,2))) AS DOUBLE) AS total_amount
FROM purchases o JOIN sl ON sl.order_id = o.order_id
GROUP BY o.order_id, o.customer_id, o.status, o.created_at
