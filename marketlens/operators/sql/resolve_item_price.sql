SELECT order_id, product_id, vendor_id, quantity, price_per_unit FROM order_lines
