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
  WHERE rn = 1),
train AS (SELECT DISTINCT customer_id, store_id FROM clean_lines WHERE issued_on < TIMESTAMP '2025-12-01 00:00:00'),
test AS (SELECT DISTINCT customer_id, store_id FROM clean_lines WHERE issued_on >= TIMESTAMP '2025-12-01 00:00:00'),
new AS (SELECT * FROM test EXCEPT SELECT * FROM train),
cases AS (
  SELECT t.customer_id, list_sort(t.s) AS train_stores, list_sort(n.s) AS new_stores
  FROM (SELECT customer_id, list(store_id) AS s FROM train GROUP BY 1) t
  JOIN (SELECT customer_id, list(store_id) AS s FROM new GROUP BY 1) n USING (customer_id)),
cs AS (SELECT customer_id, store_id, count(DISTINCT invoice_id) AS visits FROM clean_lines
        WHERE issued_on < TIMESTAMP '2025-12-01 00:00:00' GROUP BY 1, 2),
sim_norms AS (SELECT customer_id AS r, sqrt(sum(visits * visits)) AS n FROM cs GROUP BY 1 HAVING sqrt(sum(visits * visits)) > 0),
sim_dots AS (SELECT a.customer_id AS a, b.customer_id AS b, sum(a.visits * b.visits) AS dot
  FROM cs a JOIN cs b ON a.store_id = b.store_id AND a.customer_id <> b.customer_id
  WHERE a.visits <> 0 AND b.visits <> 0 GROUP BY 1, 2),
sim AS (SELECT d.a, d.b, round(d.dot / (na.n * nb.n), 12) AS cosine
  FROM sim_dots d JOIN sim_norms na ON na.r = d.a JOIN sim_norms nb ON nb.r = d.b),
nb AS (SELECT * FROM (SELECT a, b, cosine, row_number() OVER (PARTITION BY a ORDER BY cosine DESC, b) AS r
                      FROM sim WHERE cosine > 0) WHERE r <= 20),
cn AS (SELECT customer_id, unnest(new_stores) AS store_id FROM cases),
kept AS (SELECT customer_id FROM cases
         WHERE customer_id IN (SELECT customer_id FROM cs)
           AND customer_id IN (SELECT cn.customer_id FROM cn WHERE cn.store_id IN (SELECT store_id FROM cs))),
scored AS (
  SELECT nb.a AS customer_id, cs.store_id, round(sum(nb.cosine), 12) AS score
  FROM nb JOIN cs ON cs.customer_id = nb.b
  WHERE nb.a IN (SELECT customer_id FROM kept)
    AND NOT EXISTS (SELECT 1 FROM cs c2 WHERE c2.customer_id = nb.a AND c2.store_id = cs.store_id)
  GROUP BY 1, 2 HAVING round(sum(nb.cosine), 12) > 0),
lists AS (SELECT customer_id, rank, store_id, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, store_id) AS INTEGER) AS rank
  FROM scored) WHERE rank <= 10),
ssim_norms AS (SELECT store_id AS r, sqrt(sum(visits * visits)) AS n FROM cs GROUP BY 1 HAVING sqrt(sum(visits * visits)) > 0),
ssim_dots AS (SELECT a.store_id AS a, b.store_id AS b, sum(a.visits * b.visits) AS dot
  FROM cs a JOIN cs b ON a.customer_id = b.customer_id AND a.store_id <> b.store_id
  WHERE a.visits <> 0 AND b.visits <> 0 GROUP BY 1, 2),
ssim AS (SELECT d.a, d.b, round(d.dot / (na.n * nb.n), 12) AS cosine
  FROM ssim_dots d JOIN ssim_norms na ON na.r = d.a JOIN ssim_norms nb ON nb.r = d.b),
pairs AS (SELECT a.customer_id, a.store_id AS x, b.store_id AS y FROM lists a JOIN lists b
          ON a.customer_id = b.customer_id AND a.rank < b.rank)
SELECT customer_id, avg(1 - coalesce(ssim.cosine, 0.0)) AS diversity, count(*) AS n_pairs
FROM pairs LEFT JOIN ssim ON ssim.a = pairs.x AND ssim.b = pairs.y GROUP BY 1
