SELECT p.vendor_id, SUM(r.rating)::DOUBLE / COUNT(*) AS avg_rating, COUNT(*)::BIGINT AS review_count
FROM reviews r JOIN products p ON p.product_id = r.product_id GROUP BY 1
