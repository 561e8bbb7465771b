WITH text_vec AS (SELECT product_id, embedding AS t FROM product_vectors WHERE kind = 'text'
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
  FROM raw_fused)
SELECT product_id, embedding, CAST(n_images AS INTEGER) AS n_images FROM fused
