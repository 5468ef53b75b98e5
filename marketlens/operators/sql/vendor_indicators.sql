WITH rev AS (SELECT vendor_id, CAST(SUM(CAST(price_per_unit AS DECIMAL(18,2))) AS DOUBLE) AS revenue FROM order_lines GROUP BY 1),
 rat AS (SELECT p.vendor_id, SUM(r.rating)::DOUBLE / COUNT(*) AS avg_rating FROM reviews r JOIN products p ON p.product_id = r.product_id GROUP BY 1),
 ful AS (SELECT l.vendor_id, 100.0 * COUNT(*) FILTER (WHERE o.status = 'Delivered') / COUNT(*) AS fr
         FROM order_lines l JOIN purchases o ON o.order_id = l.order_id GROUP BY 1),
 b AS (SELECT s.vendor_id, s.business_name, COALESCE(rev.revenue, 0.0) AS revenue, rat.avg_rating,
              COALESCE(ful.fr, 95.0) AS fulfillment_rate
       FROM sellers s LEFT JOIN rev ON rev.vendor_id = s.vendor_id LEFT JOIN rat ON rat.vendor_id = s.vendor_id
       LEFT JOIN ful ON ful.vendor_id = s.vendor_id WHERE s.status = 'Active'),
 top AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, vendor_id) AS INTEGER) AS rank, * FROM b)
SELECT rank, vendor_id, business_name, 'rating_score' AS indicator, avg_rating * 20 AS value FROM top WHERE rank <= 10
UNION ALL SELECT rank, vendor_id, business_name, 'fulfillment_rate', fulfillment_rate FROM top WHERE rank <= 10
