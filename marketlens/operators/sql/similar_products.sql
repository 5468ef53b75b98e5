WITH f AS (SELECT product_id, category,
             CASE WHEN MAX(price) OVER () > MIN(price) OVER () THEN (price - MIN(price) OVER ()) / (MAX(price) OVER () - MIN(price) OVER ()) ELSE 0.0 END AS s
      FROM products),
n AS (SELECT *, CASE WHEN category IS NOT NULL THEN sqrt(1 + s * s) ELSE abs(s) END AS norm FROM f),
x AS (SELECT p.product_id, q.product_id AS q,
             CASE WHEN p.norm > 0 AND q.norm > 0 THEN
               ((CASE WHEN p.category = q.category THEN 1.0 ELSE 0.0 END) + p.s * q.s) / (p.norm * q.norm) ELSE 0.0 END AS similarity
      FROM n p JOIN n q ON p.product_id <> q.product_id),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY printf('%.11e', similarity)::DOUBLE DESC, q) AS rk FROM x)
SELECT product_id, CAST(rk AS INTEGER) AS rank, q AS similar_product_id, similarity FROM r WHERE rk <= 5
