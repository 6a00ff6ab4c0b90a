-- Every (table, row id, rule) broken under the shop schema's NOT NULL, CHECK, UNIQUE and foreign-key rules.
SELECT 'categories' AS table_name, id AS row_id, 'not_null:name' AS rule FROM categories WHERE name IS NULL
UNION ALL
SELECT 'categories' AS table_name, id AS row_id, 'not_null:slug' AS rule FROM categories WHERE slug IS NULL
UNION ALL
SELECT 'products' AS table_name, id AS row_id, 'not_null:name' AS rule FROM products WHERE name IS NULL
UNION ALL
SELECT 'products' AS table_name, id AS row_id, 'not_null:slug' AS rule FROM products WHERE slug IS NULL
UNION ALL
SELECT 'products' AS table_name, id AS row_id, 'not_null:price_eur' AS rule FROM products WHERE price_eur IS NULL
UNION ALL
SELECT 'product_variants' AS table_name, id AS row_id, 'not_null:name' AS rule FROM product_variants WHERE name IS NULL
UNION ALL
SELECT 'product_images' AS table_name, id AS row_id, 'not_null:product_id' AS rule FROM product_images WHERE product_id IS NULL
UNION ALL
SELECT 'product_images' AS table_name, id AS row_id, 'not_null:url' AS rule FROM product_images WHERE url IS NULL
UNION ALL
SELECT 'accounts' AS table_name, id AS row_id, 'not_null:email' AS rule FROM accounts WHERE email IS NULL
UNION ALL
SELECT 'shop_orders' AS table_name, id AS row_id, 'not_null:subtotal_eur' AS rule FROM shop_orders WHERE subtotal_eur IS NULL
UNION ALL
SELECT 'shop_orders' AS table_name, id AS row_id, 'not_null:total_eur' AS rule FROM shop_orders WHERE total_eur IS NULL
UNION ALL
SELECT 'order_lines' AS table_name, id AS row_id, 'not_null:product_name' AS rule FROM order_lines WHERE product_name IS NULL
UNION ALL
SELECT 'order_lines' AS table_name, id AS row_id, 'not_null:unit_price_eur' AS rule FROM order_lines WHERE unit_price_eur IS NULL
UNION ALL
SELECT 'order_lines' AS table_name, id AS row_id, 'not_null:quantity' AS rule FROM order_lines WHERE quantity IS NULL
UNION ALL
SELECT 'order_lines' AS table_name, id AS row_id, 'not_null:subtotal_eur' AS rule FROM order_lines WHERE subtotal_eur IS NULL
UNION ALL
SELECT 'payments' AS table_name, id AS row_id, 'not_null:amount_eur' AS rule FROM payments WHERE amount_eur IS NULL
UNION ALL
SELECT 'payments' AS table_name, id AS row_id, 'not_null:currency' AS rule FROM payments WHERE currency IS NULL
UNION ALL
SELECT 'coupons' AS table_name, id AS row_id, 'not_null:code' AS rule FROM coupons WHERE code IS NULL
UNION ALL
SELECT 'coupons' AS table_name, id AS row_id, 'not_null:discount_type' AS rule FROM coupons WHERE discount_type IS NULL
UNION ALL
SELECT 'coupons' AS table_name, id AS row_id, 'not_null:discount_value' AS rule FROM coupons WHERE discount_value IS NULL
UNION ALL
SELECT 'product_reviews' AS table_name, id AS row_id, 'not_null:rating' AS rule FROM product_reviews WHERE rating IS NULL
UNION ALL
SELECT 'order_lines', id, 'check:quantity' FROM order_lines WHERE quantity <= 0
UNION ALL
SELECT 'product_reviews', id, 'check:rating' FROM product_reviews WHERE NOT (rating BETWEEN 1 AND 5)
UNION ALL
SELECT 'coupons', id, 'check:discount_type' FROM coupons WHERE discount_type NOT IN ('percent','fixed')
UNION ALL
SELECT 'coupons', id, 'check:discount_value' FROM coupons WHERE discount_value <= 0
UNION ALL
SELECT 'categories', id, 'unique:slug' FROM categories WHERE slug IS NOT NULL AND (slug) IN (SELECT (slug) FROM categories WHERE slug IS NOT NULL GROUP BY slug HAVING count(*) > 1)
UNION ALL
SELECT 'products', id, 'unique:slug' FROM products WHERE slug IS NOT NULL AND (slug) IN (SELECT (slug) FROM products WHERE slug IS NOT NULL GROUP BY slug HAVING count(*) > 1)
UNION ALL
SELECT 'accounts', id, 'unique:email' FROM accounts WHERE email IS NOT NULL AND (email) IN (SELECT (email) FROM accounts WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
UNION ALL
SELECT 'accounts', id, 'unique:google_id' FROM accounts WHERE google_id IS NOT NULL AND (google_id) IN (SELECT (google_id) FROM accounts WHERE google_id IS NOT NULL GROUP BY google_id HAVING count(*) > 1)
UNION ALL
SELECT 'payments', id, 'unique:payment_intent_id' FROM payments WHERE payment_intent_id IS NOT NULL AND (payment_intent_id) IN (SELECT (payment_intent_id) FROM payments WHERE payment_intent_id IS NOT NULL GROUP BY payment_intent_id HAVING count(*) > 1)
UNION ALL
SELECT 'coupons', id, 'unique:code' FROM coupons WHERE code IS NOT NULL AND (code) IN (SELECT (code) FROM coupons WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1)
UNION ALL
SELECT 'product_reviews', id, 'unique:product_id,user_id' FROM product_reviews WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND (product_id, user_id) IN (SELECT (product_id, user_id) FROM product_reviews WHERE product_id IS NOT NULL AND user_id IS NOT NULL GROUP BY product_id, user_id HAVING count(*) > 1)
UNION ALL
SELECT 'products', id, 'fk:category_id' FROM products WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories)
UNION ALL
SELECT 'product_variants', id, 'fk:product_id' FROM product_variants WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
UNION ALL
SELECT 'product_images', id, 'fk:product_id' FROM product_images WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
UNION ALL
SELECT 'shop_orders', id, 'fk:user_id' FROM shop_orders WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM accounts)
UNION ALL
SELECT 'shop_orders', id, 'fk:coupon_id' FROM shop_orders WHERE coupon_id IS NOT NULL AND coupon_id NOT IN (SELECT id FROM coupons)
UNION ALL
SELECT 'order_lines', id, 'fk:order_id' FROM order_lines WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders)
UNION ALL
SELECT 'order_lines', id, 'fk:product_id' FROM order_lines WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
UNION ALL
SELECT 'order_lines', id, 'fk:product_variant_id' FROM order_lines WHERE product_variant_id IS NOT NULL AND product_variant_id NOT IN (SELECT id FROM product_variants)
UNION ALL
SELECT 'payments', id, 'fk:order_id' FROM payments WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders)
UNION ALL
SELECT 'product_reviews', id, 'fk:product_id' FROM product_reviews WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
UNION ALL
SELECT 'product_reviews', id, 'fk:user_id' FROM product_reviews WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM accounts)
UNION ALL
SELECT 'product_reviews', id, 'fk:order_id' FROM product_reviews WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders)
