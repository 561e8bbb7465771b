WITH products AS (
  SELECT product_id, merchant, url, name, description, price, currency, scraped_at, image_urls
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY scraped_at DESC, record_id DESC) AS rn
        FROM product_records) WHERE rn = 1)
SELECT product_id, price,
  CASE WHEN regexp_matches(split_part(regexp_replace(replace(price, ',', '.'), '^\s+|\s+$', '', 'g'), ' ', 1),
                           '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
       THEN CAST(split_part(regexp_replace(replace(price, ',', '.'), '^\s+|\s+$', '', 'g'), ' ', 1) AS DOUBLE) END AS price_value
FROM products
