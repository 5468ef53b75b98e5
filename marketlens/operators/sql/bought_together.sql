WITH h AS (SELECT DISTINCT order_id, product_id FROM order_lines
           WHERE order_id IN (SELECT order_id FROM purchases WHERE status IS DISTINCT FROM 'Cancelled')
             AND product_id IN (SELECT product_id FROM products)),
n AS (SELECT product_id, COUNT(*) AS n FROM h GROUP BY 1),
p AS (SELECT a.product_id, b.product_id AS other_product_id, COUNT(*) AS orders_together
      FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2),
s AS (SELECT p.*, orders_together / sqrt(x.n::DOUBLE * y.n) AS similarity
      FROM p JOIN n x ON x.product_id = p.product_id JOIN n y ON y.product_id = p.other_product_id),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY printf('%.11e', similarity)::DOUBLE DESC, other_product_id) AS rank FROM s)
SELECT product_id, rank::INT AS rank, other_product_id, orders_together, similarity FROM r WHERE rank <= 5
