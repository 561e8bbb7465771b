WITH products AS (
  SELECT product_id, merchant, url, name, description, price, currency, scraped_at, image_urls
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY scraped_at DESC, record_id DESC) AS rn
        FROM product_records) WHERE rn = 1)
SELECT product_id, merchant, url, name, description, price, currency, scraped_at FROM products
