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
text_vec AS (SELECT product_id, embedding AS t FROM product_vectors WHERE kind = 'text'
                 QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY vector_id) = 1),
img_parts AS (SELECT product_id, i, avg(CAST(e AS DOUBLE)) AS m, count(*) AS n
              FROM (SELECT product_id, unnest(embedding) AS e, generate_subscripts(embedding, 1) AS i
                    FROM product_vectors WHERE kind = 'image') GROUP BY 1, 2),
img AS (SELECT product_id, list(m ORDER BY i) AS m, max(n) AS n_images FROM img_parts GROUP BY 1),
raw_fused AS (
  SELECT t.product_id, coalesce(i.n_images, 0) AS n_images,
         CASE WHEN i.m IS NULL THEN list_transform(t.t, lambda x: CAST(x AS DOUBLE))
              ELSE list_transform(list_zip(i.m, t.t), lambda z: (z[1] + CAST(z[2] AS DOUBLE)) / 2) END AS v
  FROM text_vec t LEFT JOIN img i USING (product_id)),
fused AS (
  SELECT product_id, n_images,
         list_transform(v, lambda x: CAST(x / greatest(sqrt(list_sum(list_transform(v, lambda y: y * y))), 1e-8) AS FLOAT)) AS embedding
  FROM raw_fused),
valid AS (SELECT p.*, (SELECT count(*) FROM images i WHERE i.product_id = p.product_id) AS n_images
          FROM products p WHERE NOT (p.name IS NULL OR regexp_replace(p.name, '^\s+|\s+$', '', 'g') = '')
            AND EXISTS (SELECT 1 FROM images i WHERE i.product_id = p.product_id)),
catalogue AS (SELECT v.product_id, v.merchant, v.name, v.price, v.currency, v.url, f.embedding
              FROM valid v JOIN fused f USING (product_id))
SELECT c.product_id, c.merchant, c.name, c.price, c.currency, c.url,
       c.name || '. ' || substring(coalesce(p.description, ''), 1, 200) AS text_repr, c.embedding
FROM catalogue c JOIN products p USING (product_id)
