SELECT product_id, vendor_id, name, category, description, price, current_stock, low_stock_threshold, status FROM products
