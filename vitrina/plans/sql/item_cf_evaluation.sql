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
universe AS (SELECT DISTINCT store_id FROM sp),
ct AS (SELECT customer_id, unnest(train_stores) AS store_id FROM cases),
cn AS (SELECT customer_id, unnest(new_stores) AS store_id FROM cases),
kept AS (SELECT customer_id FROM cases
         WHERE customer_id IN (SELECT customer_id FROM ct JOIN universe USING (store_id))
           AND customer_id IN (SELECT customer_id FROM cn JOIN universe USING (store_id))),
sums AS (SELECT ct.customer_id, s.b AS store_id, sum(s.cosine) AS total
         FROM ct JOIN sim s ON s.a = ct.store_id GROUP BY 1, 2),
scored AS (
  SELECT k.customer_id, u.store_id,
         CASE WHEN ct.store_id IS NOT NULL THEN -1.0 ELSE round(coalesce(sums.total, 0.0), 12) END AS score
  FROM kept k CROSS JOIN universe u
  LEFT JOIN ct ON ct.customer_id = k.customer_id AND ct.store_id = u.store_id
  LEFT JOIN sums ON sums.customer_id = k.customer_id AND sums.store_id = u.store_id),
lists AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, store_id) AS rank FROM scored)
  WHERE rank <= 10),
top AS (SELECT * FROM lists WHERE rank <= 10),
rel AS (SELECT DISTINCT cn.customer_id, cn.store_id FROM cn JOIN kept USING (customer_id)
        WHERE cn.store_id IN (SELECT store_id FROM universe)),
marked AS (SELECT top.*, CASE WHEN rel.store_id IS NULL THEN 0 ELSE 1 END AS hit
           FROM top LEFT JOIN rel ON rel.customer_id = top.customer_id AND rel.store_id = top.store_id),
per AS (SELECT customer_id, count(*) AS n_top, sum(hit) AS hits, sum(hit / log2(rank + 1)) AS dcg
        FROM marked GROUP BY 1),
nrel AS (SELECT customer_id, count(*) AS n_rel FROM rel GROUP BY 1),
m AS (
  SELECT k.customer_id,
         CASE WHEN coalesce(n_top, 0) > 0 THEN hits / n_top ELSE 0.0 END AS precision,
         CASE WHEN coalesce(n_rel, 0) > 0 THEN coalesce(hits, 0) / n_rel ELSE 0.0 END AS recall,
         CASE WHEN coalesce(n_rel, 0) > 0
              THEN coalesce(dcg, 0.0) / (SELECT sum(1.0 / log2(r + 1)) FROM range(1, least(n_rel, 10) + 1) t(r))
              ELSE 0.0 END AS ndcg,
         CASE WHEN coalesce(hits, 0) > 0 THEN 1.0 ELSE 0.0 END AS hit_rate
  FROM kept k LEFT JOIN per USING (customer_id) LEFT JOIN nrel USING (customer_id)),
pairs AS (SELECT a.customer_id, a.store_id AS x, b.store_id AS y FROM lists a JOIN lists b
          ON a.customer_id = b.customer_id AND a.rank < b.rank),
div AS (SELECT customer_id, avg(1 - coalesce(sim.cosine, 0.0)) AS d FROM pairs
        LEFT JOIN sim ON sim.a = pairs.x AND sim.b = pairs.y GROUP BY 1)
SELECT 'item_cf' AS model, 10 AS k, (SELECT count(*) FROM kept) AS n_cases,
       coalesce(avg(precision), 0.0) AS precision, coalesce(avg(recall), 0.0) AS recall,
       coalesce(avg(ndcg), 0.0) AS ndcg, coalesce(avg(hit_rate), 0.0) AS hit_rate,
       CASE WHEN (SELECT count(*) FROM kept) = 0 THEN 0.0
            ELSE (SELECT count(DISTINCT store_id) FROM lists) / (SELECT count(*) FROM universe) END AS coverage,
       coalesce((SELECT avg(d) FROM div), 0.0) AS diversity
FROM m
