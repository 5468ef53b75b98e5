SELECT vendor_id, user_id, business_name, owner_name, city, state, commission_percentage, status
FROM sellers WHERE vendor_id = 1
