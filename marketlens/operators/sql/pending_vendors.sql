SELECT vendor_id, business_name, owner_name, gst_number, city, state FROM sellers WHERE status = 'Pending'
