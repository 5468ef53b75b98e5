WITH fs AS (SELECT user_id, arg_min(vendor_id, vendor_id) AS vendor_id, arg_min(status, vendor_id) AS st
            FROM sellers WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT u.user_id, u.role,
       CASE WHEN u.role = 'vendor' THEN fs.vendor_id END AS vendor_id,
       NOT (COALESCE(u.role = 'vendor', false) AND COALESCE(fs.st IN ('Pending', 'Suspended'), false)) AS allowed
FROM users u LEFT JOIN fs ON fs.user_id = u.user_id
