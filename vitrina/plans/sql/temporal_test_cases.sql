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
  JOIN (SELECT customer_id, list(store_id) AS s FROM new GROUP BY 1) n USING (customer_id))
SELECT * FROM cases
