SELECT product_id, vendor_id, name, category, current_stock, low_stock_threshold FROM products WHERE current_stock <= low_stock_threshold
