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
sp AS (SELECT store_id, product_id, coalesce(sum(qty), 0.0) AS value FROM clean_lines
        WHERE issued_on < TIMESTAMP '2025-12-01 00:00:00' GROUP BY 1, 2),
sim_norms AS (SELECT store_id AS r, sqrt(sum(value * value)) AS n FROM sp GROUP BY 1 HAVING sqrt(sum(value * value)) > 0),
sim_dots AS (SELECT a.store_id AS a, b.store_id AS b, sum(a.value * b.value) AS dot
  FROM sp a JOIN sp b ON a.product_id = b.product_id AND a.store_id <> b.store_id
  WHERE a.value <> 0 AND b.value <> 0 GROUP BY 1, 2),
sim AS (SELECT d.a, d.b, round(d.dot / (na.n * nb.n), 12) AS cosine
  FROM sim_dots d JOIN sim_norms na ON na.r = d.a JOIN sim_norms nb ON nb.r = d.b),
u AS (SELECT DISTINCT store_id FROM sp),
ct AS (SELECT customer_id, unnest(train_stores) AS store_id FROM cases),
cn AS (SELECT customer_id, unnest(new_stores) AS store_id FROM cases),
kept AS (SELECT customer_id FROM cases
         WHERE customer_id IN (SELECT customer_id FROM ct JOIN u USING (store_id))
           AND customer_id IN (SELECT customer_id FROM cn JOIN u USING (store_id))),
sums AS (SELECT ct.customer_id, s.b AS store_id, sum(s.cosine) AS total
         FROM ct JOIN sim s ON s.a = ct.store_id GROUP BY 1, 2),
scored AS (
  SELECT k.customer_id, u.store_id,
         CASE WHEN ct.store_id IS NOT NULL THEN -1.0 ELSE round(coalesce(sums.total, 0.0), 12) END AS score
  FROM kept k CROSS JOIN u
  LEFT JOIN ct ON ct.customer_id = k.customer_id AND ct.store_id = u.store_id
  LEFT JOIN sums ON sums.customer_id = k.customer_id AND sums.store_id = u.store_id)
SELECT customer_id, rank, store_id, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, store_id) AS INTEGER) AS rank
  FROM scored) WHERE rank <= 10
