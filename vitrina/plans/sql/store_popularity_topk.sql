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
u AS (SELECT DISTINCT store_id FROM sp),
pop AS (SELECT store_id, count(DISTINCT customer_id) AS n FROM clean_lines WHERE issued_on < TIMESTAMP '2025-12-01 00:00:00' GROUP BY 1),
popular AS (SELECT store_id, n, row_number() OVER (ORDER BY n DESC, store_id) AS pos
            FROM pop WHERE store_id IN (SELECT store_id FROM u) QUALIFY pos <= 20),
cn AS (SELECT customer_id, unnest(new_stores) AS store_id FROM cases),
kept AS (SELECT * FROM cases WHERE customer_id IN (SELECT customer_id FROM cn JOIN u USING (store_id)))
SELECT customer_id, rank, store_id, score FROM (
  SELECT kept.customer_id, popular.store_id, popular.n AS score,
         CAST(row_number() OVER (PARTITION BY kept.customer_id ORDER BY pos) AS INTEGER) AS rank
  FROM kept CROSS JOIN popular WHERE NOT list_contains(kept.train_stores, popular.store_id))
WHERE rank <= 10
