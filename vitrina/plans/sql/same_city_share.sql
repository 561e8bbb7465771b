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
train AS (SELECT DISTINCT customer_id, store_id FROM clean_lines WHERE issued_on < TIMESTAMP '2025-12-01 00:00:00'),
test AS (SELECT DISTINCT customer_id, store_id FROM clean_lines WHERE issued_on >= TIMESTAMP '2025-12-01 00:00:00'),
new AS (SELECT * FROM test EXCEPT SELECT * FROM train),
cases AS (
  SELECT t.customer_id, list_sort(t.s) AS train_stores, list_sort(n.s) AS new_stores
  FROM (SELECT customer_id, list(store_id) AS s FROM train GROUP BY 1) t
  JOIN (SELECT customer_id, list(store_id) AS s FROM new GROUP BY 1) n USING (customer_id)),
per AS (SELECT l.customer_id, p.city, count(*) AS lines FROM clean_lines l JOIN profiles p USING (store_id)
        WHERE l.issued_on < TIMESTAMP '2025-12-01 00:00:00' GROUP BY 1, 2),
best AS (SELECT * FROM per QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY lines DESC, city ASC NULLS LAST) = 1),
prim AS (SELECT customer_id, array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(city, '^\s+|\s+$', '', 'g')), '(\pL+|\PL)'), lambda x: upper(x[1]) || x[2:]), '') AS city_title FROM best WHERE city IS NOT NULL),
pairs AS (SELECT c.customer_id, unnest(c.new_stores) AS store_id FROM cases c),
counted AS (
  SELECT pairs.customer_id, array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(p.city, '^\s+|\s+$', '', 'g')), '(\pL+|\PL)'), lambda x: upper(x[1]) || x[2:]), '') AS store_city, prim.city_title
  FROM pairs JOIN profiles p USING (store_id) JOIN prim USING (customer_id)
  WHERE p.city IS NOT NULL AND p.city <> '')
SELECT count(*) AS pairs, count(*) FILTER (WHERE store_city = city_title) AS same_city,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE store_city = city_title) / count(*) END AS share
FROM counted
