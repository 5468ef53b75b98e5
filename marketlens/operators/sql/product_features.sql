WITH f AS (SELECT product_id, category,
             CASE WHEN MAX(price) OVER () > MIN(price) OVER () THEN (price - MIN(price) OVER ()) / (MAX(price) OVER () - MIN(price) OVER ()) ELSE 0.0 END AS s
      FROM products) SELECT product_id, category, s AS price_scaled FROM f
