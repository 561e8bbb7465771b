WITH clean_lines AS (
  SELECT invoice_id, product_id, line_num, customer_id, store_id, merchant_id, description, qty, unit_price,
         vat_rate, issued_on
  FROM (SELECT invoice_id, product_id, coalesce(line_num, 0) AS line_num,
               lower(regexp_replace(customer_ref, '^\s+|\s+$', '', 'g')) AS customer_id,
               store_ref AS store_id, merchant_ref AS merchant_id, desc_clean AS description, qty,
               unit_price_with_vat AS unit_price, vat_rate, issued_on,
               row_number() OVER (PARTITION BY invoice_id, product_id, coalesce(line_num, 0)
                                  ORDER BY export_row) AS rn
        FROM invoice_lines)
  WHERE rn = 1), profiles AS (
  SELECT store_ref AS store_id, merchant_ref AS merchant_id, merchant_name, merchant_city AS city,
         revenue_items_sum AS revenue, num_invoices, num_distinct_products, median_unit_price
  FROM (SELECT *, row_number() OVER (PARTITION BY store_ref ORDER BY load_seq DESC) AS rn
        FROM store_profile_rows)
  WHERE rn = 1),
products AS (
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
cities AS (SELECT DISTINCT l.product_id, array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(p.city, '^\s+|\s+$', '', 'g')), '(\pL+|\PL)'), lambda x: upper(x[1]) || x[2:]), '') AS city
           FROM clean_lines l JOIN profiles p USING (store_id) WHERE p.city IS NOT NULL),
q AS (SELECT request_id, query_vector, merchant AS want, min_price, max_price,
             CASE WHEN city IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(city, '^\s+|\s+$', '', 'g')), '(\pL+|\PL)'), lambda x: upper(x[1]) || x[2:]), '') END AS want_city
      FROM request_log WHERE endpoint = 'chat_search' AND query_vector IS NOT NULL),
ranked AS (
  SELECT q.*, c.product_id, c.merchant, c.name, c.price, CASE WHEN regexp_matches(split_part(regexp_replace(replace(c.price, ',', '.'), '^\s+|\s+$', '', 'g'), ' ', 1), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(split_part(regexp_replace(replace(c.price, ',', '.'), '^\s+|\s+$', '', 'g'), ' ', 1) AS DOUBLE) END AS pv,
         round(list_dot_product(list_transform(q.query_vector, lambda x: CAST(x AS DOUBLE)),
                                list_transform(c.embedding, lambda x: CAST(x AS DOUBLE))), 12) AS score
  FROM q CROSS JOIN catalogue c),
top50 AS (SELECT * FROM ranked QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY score DESC, product_id) <= 50),
kept AS (
  SELECT * FROM top50
  WHERE (want IS NULL OR merchant = want)
    AND ((min_price IS NULL AND max_price IS NULL)
         OR (pv IS NOT NULL AND (min_price IS NULL OR pv >= min_price) AND (max_price IS NULL OR pv <= max_price)))
    AND score >= 0.10
    AND (want_city IS NULL OR EXISTS (SELECT 1 FROM cities ci WHERE ci.product_id = top50.product_id AND ci.city = want_city)))
SELECT request_id, rank, product_id, merchant, name, price, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY score DESC, product_id) AS INTEGER) AS rank FROM kept)
WHERE rank <= 10
