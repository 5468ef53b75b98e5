SELECT DISTINCT 'vendor' AS facet, business_name AS value FROM sellers WHERE business_name IS NOT NULL
UNION SELECT DISTINCT 'category', category FROM products WHERE category IS NOT NULL
