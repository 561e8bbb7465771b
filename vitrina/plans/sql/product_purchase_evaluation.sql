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
clean_lines AS (
  SELECT invoice_id, product_id, line_num, customer_id, store_id, merchant_id, description, qty, unit_price,
         vat_rate, issued_on
  FROM (SELECT invoice_id, product_id, coalesce(line_num, 0) AS line_num,
               lower(regexp_replace(customer_ref, '^\s+|\s+$', '', 'g')) AS customer_id,
               store_ref AS store_id, merchant_ref AS merchant_id, desc_clean AS description, qty,
               unit_price_with_vat AS unit_price, vat_rate, issued_on,
               row_number() OVER (PARTITION BY invoice_id, product_id, coalesce(line_num, 0)
                                  ORDER BY export_row) AS rn
        FROM invoice_lines)
  WHERE rn = 1),
purchases AS (SELECT customer_id, product_id, min(issued_on) < TIMESTAMP '2025-12-01' AS before
              FROM clean_lines JOIN catalogue USING (product_id) WHERE issued_on IS NOT NULL GROUP BY 1, 2),
cases AS (SELECT customer_id FROM purchases GROUP BY 1 HAVING bool_or(before) AND bool_or(NOT before)),
means AS (SELECT customer_id, i, avg(CAST(e AS DOUBLE)) AS m
          FROM (SELECT p.customer_id, unnest(c.embedding) AS e, generate_subscripts(c.embedding, 1) AS i
                FROM purchases p JOIN cases USING (customer_id) JOIN catalogue c USING (product_id) WHERE p.before) GROUP BY 1, 2),
tastes AS (SELECT customer_id, list(m ORDER BY i) AS taste FROM means GROUP BY 1),
buyers AS (SELECT product_id, count(*) AS n FROM purchases WHERE before GROUP BY 1),
scored AS (
  SELECT 'content' AS model, t.customer_id, c.product_id,
         round(list_dot_product(t.taste, list_transform(c.embedding, lambda x: CAST(x AS DOUBLE))), 12) AS score
  FROM tastes t CROSS JOIN catalogue c
  UNION ALL
  SELECT 'popularity', t.customer_id, c.product_id, coalesce(b.n, 0) FROM tastes t CROSS JOIN catalogue c LEFT JOIN buyers b USING (product_id)),
lists AS (
  SELECT s.*, row_number() OVER (PARTITION BY model, s.customer_id ORDER BY score DESC, s.product_id) AS rank
  FROM scored s ANTI JOIN (SELECT * FROM purchases WHERE before) p ON p.customer_id = s.customer_id AND p.product_id = s.product_id
  QUALIFY rank <= 10),
relevant AS (SELECT customer_id, product_id FROM purchases JOIN cases USING (customer_id) WHERE NOT before),
per_list AS (
  SELECT l.model, l.customer_id, count(*) AS n_top, count(r.product_id) AS hits,
         coalesce(sum(CASE WHEN r.product_id IS NOT NULL THEN 1 / log2(rank + 1) END), 0) AS dcg
  FROM lists l LEFT JOIN relevant r ON r.customer_id = l.customer_id AND r.product_id = l.product_id GROUP BY 1, 2),
per_case AS (
  SELECT m.model, customer_id, n_relevant, coalesce(n_top, 0) AS n_top, coalesce(hits, 0) AS hits, coalesce(dcg, 0) AS dcg,
         list_sum(list_transform(range(1, least(n_relevant, 10) + 1), lambda r: 1 / log2(r + 1))) AS ideal
  FROM (SELECT unnest(['content', 'popularity']) AS model) m
  CROSS JOIN (SELECT customer_id, count(*) AS n_relevant FROM relevant GROUP BY 1) n LEFT JOIN per_list p USING (model, customer_id))
SELECT m.model, count(customer_id) AS n_cases,
       coalesce(avg(CASE WHEN n_top > 0 THEN hits / n_top ELSE 0 END), 0) AS "precision",
       coalesce(avg(hits / n_relevant), 0) AS recall, coalesce(avg(dcg / ideal), 0) AS ndcg,
       coalesce(avg(CASE WHEN hits > 0 THEN 1.0 ELSE 0.0 END), 0) AS hit_rate,
       coalesce((SELECT count(DISTINCT product_id) FROM lists l WHERE l.model = m.model) / nullif((SELECT count(*) FROM catalogue), 0), 0) AS coverage
FROM (SELECT unnest(['content', 'popularity']) AS model) m LEFT JOIN per_case USING (model) GROUP BY 1
