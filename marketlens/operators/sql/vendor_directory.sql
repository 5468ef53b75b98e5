SELECT vendor_id, business_name, owner_name, city, state, status FROM sellers WHERE status IS DISTINCT FROM 'Pending'
