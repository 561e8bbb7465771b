WITH products AS (
  SELECT product_id, merchant, url, name, description, price, currency, scraped_at, image_urls
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY scraped_at DESC, record_id DESC) AS rn
        FROM product_records) WHERE rn = 1)
SELECT merchant, count(*) AS products, count(*) FILTER (WHERE (name IS NULL OR regexp_replace(name, '^\s+|\s+$', '', 'g') = '')) AS missing_name,
       count(*) FILTER (WHERE (description IS NULL OR regexp_replace(description, '^\s+|\s+$', '', 'g') = '')) AS missing_description,
       count(*) FILTER (WHERE (price IS NULL OR regexp_replace(price, '^\s+|\s+$', '', 'g') = '')) AS missing_price
FROM products GROUP BY 1
