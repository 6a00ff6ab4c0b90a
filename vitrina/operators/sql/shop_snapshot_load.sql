-- Rows per shop table.
SELECT 'categories' AS table_name, count(*) AS row_count FROM categories
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'product_variants', count(*) FROM product_variants
UNION ALL SELECT 'product_images', count(*) FROM product_images
UNION ALL SELECT 'accounts', count(*) FROM accounts
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_lines', count(*) FROM order_lines
UNION ALL SELECT 'payments', count(*) FROM payments
UNION ALL SELECT 'payment_events', count(*) FROM payment_events
UNION ALL SELECT 'coupons', count(*) FROM coupons
UNION ALL SELECT 'product_reviews', count(*) FROM product_reviews
UNION ALL SELECT 'request_log', count(*) FROM request_log
