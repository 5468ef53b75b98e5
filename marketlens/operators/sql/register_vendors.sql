WITH a AS (SELECT DISTINCT * FROM seller_applications),
m AS (SELECT *, (email IS NULL OR email = '' OR business_name IS NULL OR business_name = '' OR owner_name IS NULL
                 OR owner_name = '' OR gst_number IS NULL OR gst_number = '') AS missing FROM a),
e AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY email ORDER BY submitted_at, application_id) AS k FROM m
      WHERE NOT missing AND email NOT IN (SELECT email FROM users WHERE email IS NOT NULL)),
acc AS (SELECT application_id, ROW_NUMBER() OVER (ORDER BY submitted_at, application_id) AS pos FROM e WHERE k = 1)
SELECT m.application_id,
       CASE WHEN m.missing THEN 'missing_field' WHEN acc.pos IS NULL THEN 'email_exists' ELSE 'accepted' END AS outcome,
       (SELECT COALESCE(MAX(user_id), 0) FROM users) + acc.pos AS user_id,
       (SELECT COALESCE(MAX(vendor_id), 0) FROM sellers) + acc.pos AS vendor_id
FROM m LEFT JOIN acc ON acc.application_id = m.application_id
