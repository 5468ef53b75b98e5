WITH r AS (SELECT l.vendor_id, CAST(SUM(CAST(price_per_unit AS DECIMAL(18,2))) AS DOUBLE) AS revenue
           FROM order_lines l GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, r.vendor_id) AS INTEGER) AS rank, r.vendor_id, s.business_name, revenue
FROM r JOIN sellers s ON s.vendor_id = r.vendor_id ORDER BY revenue DESC, r.vendor_id LIMIT 5
