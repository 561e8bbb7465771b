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
              FROM valid v JOIN fused f USING (product_id)),
cats(merchant, words) AS (VALUES
  ('pawsome', ['crocchette', 'umido', 'lettiera', 'guinzaglio', 'cuccia', 'snack', 'antiparassitario', 'gioco']),
  ('velluto', ['abito', 'gonna', 'giacca', 'maglia', 'borsa', 'camicia', 'pantalone', 'cappotto']),
  ('cartaverde', ['quaderno', 'penna', 'agenda', 'zaino', 'astuccio', 'matita', 'raccoglitore', 'colla'])),
slugged AS (
  SELECT p.product_id, p.merchant, lower(p.name) AS lname, coalesce(c.words, []) AS words,
         list_filter(string_split(CASE WHEN regexp_matches(split_part(p.url, '?', 1), '^[A-Za-z][A-Za-z0-9+.-]*://')
                                       THEN regexp_extract(split_part(p.url, '?', 1), '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*(.*)$', 1)
                                       ELSE split_part(p.url, '?', 1) END, '/'), lambda s: s <> '' AND s <> 'p' AND NOT regexp_full_match(s, '[0-9]+')) AS segs
  FROM products p LEFT JOIN cats c USING (merchant)),
categorised AS (
  SELECT product_id, merchant,
         CASE WHEN len(segs) > 0 AND list_contains(words, lower(split_part(segs[-1], '-', 1))) THEN lower(split_part(segs[-1], '-', 1)) END AS from_slug,
         list_filter(words, lambda w: contains(lname, w))[1] AS from_name
  FROM slugged),
categories AS (SELECT product_id, merchant, coalesce(from_slug, from_name) AS category,
                      CASE WHEN from_slug IS NOT NULL THEN 'slug' WHEN from_name IS NOT NULL THEN 'name' END AS source
               FROM categorised),
q AS (SELECT request_id, query_vector, expected_merchant, expected_category FROM request_log
      WHERE endpoint = 'search_text' AND query_vector IS NOT NULL AND expected_merchant IS NOT NULL),
ranked AS (
  SELECT q.*, c.product_id, c.merchant, c.name, g.category,
         row_number() OVER (PARTITION BY q.request_id ORDER BY round(list_dot_product(
           list_transform(q.query_vector, lambda x: CAST(x AS DOUBLE)),
           list_transform(c.embedding, lambda x: CAST(x AS DOUBLE))), 12) DESC, c.product_id) AS rank
  FROM q CROSS JOIN catalogue c LEFT JOIN categories g USING (product_id)),
top AS (SELECT * FROM ranked WHERE rank <= 10)
SELECT q.request_id,
       coalesce(bool_or(t.merchant = q.expected_merchant AND t.rank <= 5), false) AS merchant_hit_5,
       coalesce(bool_or(t.merchant = q.expected_merchant), false) AS merchant_hit_10,
       coalesce(bool_or(coalesce(t.category = q.expected_category, false) AND t.rank <= 5), false) AS category_hit_5,
       coalesce(bool_or(coalesce(t.category = q.expected_category, false)), false) AS category_hit_10,
       coalesce(list(t.name ORDER BY t.rank) FILTER (WHERE t.rank <= 3), []) AS top3
FROM q LEFT JOIN top t USING (request_id) GROUP BY q.request_id
