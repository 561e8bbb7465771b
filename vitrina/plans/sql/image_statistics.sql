WITH products AS (
  SELECT product_id, merchant, url, name, description, price, currency, scraped_at, image_urls
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY scraped_at DESC, record_id DESC) AS rn
        FROM product_records) WHERE rn = 1),
images AS (
  SELECT product_id, image_url, CAST(pos AS INTEGER) AS position,
         'data/images/' || merchant || '/' || product_id || '/' || pos || '.jpg' AS local_path
  FROM (SELECT product_id, merchant, u.image_url, row_number() OVER (PARTITION BY product_id ORDER BY u.first_pos) - 1 AS pos
        FROM (SELECT product_id, merchant, image_url, min(i) AS first_pos
              FROM (SELECT product_id, merchant, unnest(image_urls) AS image_url, generate_subscripts(image_urls, 1) AS i
                    FROM products)
              WHERE image_url IS NOT NULL AND image_url <> '' GROUP BY 1, 2, 3) u)),
per AS (SELECT p.merchant, p.product_id, (SELECT count(*) FROM images i WHERE i.product_id = p.product_id) AS n
        FROM products p)
SELECT merchant, count(DISTINCT product_id) AS products, count(*) FILTER (WHERE n = 0) AS products_with_zero_images,
       avg(n) AS avg_images_per_product, max(n) AS max_images_per_product
FROM per GROUP BY 1
