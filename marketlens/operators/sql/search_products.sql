WITH p AS (SELECT * FROM products WHERE regexp_matches(lower(name), 'charger') AND category = 'Electronics')
SELECT p.product_id, p.vendor_id, s.business_name, p.category, p.name, p.price, p.current_stock, p.status
FROM p LEFT JOIN sellers s ON s.vendor_id = p.vendor_id
