WITH RECURSIVE r AS (SELECT DISTINCT * FROM status_changes),
o AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY entity, entity_id ORDER BY requested_at, change_id) AS rn FROM r),
cur AS (SELECT 'vendor' AS entity, vendor_id AS id, status FROM sellers
        UNION ALL SELECT 'product', product_id, status FROM products),
allowed AS (SELECT * FROM (VALUES ('vendor', 'Pending', 'Active'), ('vendor', 'Pending', 'Suspended'),
                                  ('vendor', 'Active', 'Suspended'), ('vendor', 'Suspended', 'Active'),
                                  ('product', 'Active', 'Disabled'), ('product', 'Disabled', 'Active')) v(entity, f, t)),
walk(entity, entity_id, rn, change_id, new_status, found, old_status, ok) AS (
  SELECT o.entity, o.entity_id, o.rn, o.change_id, o.new_status, c.id IS NOT NULL, c.status,
         EXISTS (SELECT 1 FROM allowed a WHERE a.entity = o.entity AND a.t = o.new_status
                 AND a.f = CASE WHEN o.entity = 'product' THEN COALESCE(c.status, 'Active') ELSE c.status END)
  FROM o LEFT JOIN cur c ON c.entity = o.entity AND c.id = o.entity_id WHERE o.rn = 1
  UNION ALL
  SELECT o.entity, o.entity_id, o.rn, o.change_id, o.new_status, w.found,
         CASE WHEN w.ok AND w.found THEN w.new_status ELSE w.old_status END,
         EXISTS (SELECT 1 FROM allowed a WHERE a.entity = o.entity AND a.t = o.new_status
                 AND a.f = CASE WHEN o.entity = 'product'
                                THEN COALESCE(CASE WHEN w.ok AND w.found THEN w.new_status ELSE w.old_status END, 'Active')
                                ELSE CASE WHEN w.ok AND w.found THEN w.new_status ELSE w.old_status END END)
  FROM walk w JOIN o ON o.entity = w.entity AND o.entity_id = w.entity_id AND o.rn = w.rn + 1)
SELECT change_id, entity, entity_id, CASE WHEN found THEN old_status END AS old_status, new_status,
       CASE WHEN NOT found THEN 'unknown_id' WHEN ok THEN 'applied' ELSE 'not_allowed' END AS result
FROM walk
UNION ALL
SELECT change_id, entity, entity_id, NULL, new_status, 'unknown_id' FROM r WHERE entity IS NULL
