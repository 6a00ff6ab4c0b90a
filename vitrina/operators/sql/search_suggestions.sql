
-- Each word of active products' names and materials, with the active products that a search for it lists.
WITH active AS (SELECT * FROM products WHERE is_active),
words AS (SELECT DISTINCT unnest(regexp_extract_all(lower(concat_ws(' ', name, material)), '[\p{L}\p{N}]{3,}')) AS term FROM active)
SELECT term, count(*) AS products, count(*) FILTER (WHERE stock > 0) AS in_stock
FROM words JOIN active ON contains(lower(name), term) OR contains(lower(description), term) OR contains(lower(material), term)
GROUP BY term
