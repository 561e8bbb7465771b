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
spend AS (SELECT customer_id, store_id,
                 CASE WHEN sum(unit_price * qty) IS NULL OR sum(unit_price * qty) = 0 THEN 1.0 ELSE sum(unit_price * qty) END AS value
          FROM clean_lines GROUP BY 1, 2),
q AS (SELECT DISTINCT lower(regexp_replace(customer_ref, '^\s+|\s+$', '', 'g')) AS customer_id FROM request_log
      WHERE endpoint = 'recommend_stores' AND customer_ref IS NOT NULL AND city IS NOT NULL),
qs AS (SELECT spend.* FROM spend WHERE customer_id IN (SELECT customer_id FROM q)),
norms AS (SELECT customer_id, sqrt(sum(value * value)) AS n FROM spend GROUP BY 1),
dots AS (SELECT a.customer_id AS a, b.customer_id AS b, sum(a.value * b.value) AS dot
         FROM qs a JOIN spend b ON a.store_id = b.store_id AND a.customer_id <> b.customer_id GROUP BY 1, 2),
sim AS (SELECT d.a, d.b, round(d.dot / (na.n * nb.n), 12) AS cosine FROM dots d
        JOIN norms na ON na.customer_id = d.a JOIN norms nb ON nb.customer_id = d.b WHERE na.n > 0 AND nb.n > 0),
nb AS (SELECT * FROM sim WHERE cosine > 0 QUALIFY row_number() OVER (PARTITION BY a ORDER BY cosine DESC, b) <= 20),
raw AS (SELECT nb.a AS customer_id, s.store_id, sum(nb.cosine) AS raw FROM nb JOIN spend s ON s.customer_id = nb.b
        WHERE NOT EXISTS (SELECT 1 FROM spend o WHERE o.customer_id = nb.a AND o.store_id = s.store_id)
        GROUP BY 1, 2),
scored AS (SELECT customer_id, store_id, round(raw / max(raw) OVER (PARTITION BY customer_id), 12) AS score FROM raw),
keys AS (SELECT store_id, CASE WHEN merchant_name IS NOT NULL AND merchant_name <> ''
                                   THEN merchant_name || '|' || coalesce(city, '') END AS named_key FROM profiles),
taken AS (SELECT DISTINCT s.customer_id, k.named_key FROM spend s JOIN keys k USING (store_id) WHERE k.named_key IS NOT NULL),
keyed AS (SELECT sc.*, coalesce(k.named_key, chr(0) || sc.store_id) AS key FROM scored sc LEFT JOIN keys k USING (store_id)),
allowed AS (SELECT * FROM keyed WHERE NOT EXISTS (SELECT 1 FROM taken t WHERE t.customer_id = keyed.customer_id AND t.named_key = keyed.key)),
first_per_key AS (SELECT * FROM allowed QUALIFY row_number() OVER (PARTITION BY customer_id, key ORDER BY score DESC, store_id) = 1),
live AS (SELECT customer_id, rank, store_id, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, store_id) AS INTEGER) AS rank FROM first_per_key)
  WHERE rank <= 25),
asked AS (SELECT DISTINCT lower(regexp_replace(customer_ref, '^\s+|\s+$', '', 'g')) AS customer_id, city FROM request_log
          WHERE endpoint = 'recommend_stores' AND city IS NOT NULL AND customer_ref IS NOT NULL),
matched AS (
  SELECT a.customer_id, a.city, l.rank AS original, l.store_id, l.score
  FROM asked a JOIN live l USING (customer_id) JOIN profiles p USING (store_id)
  WHERE p.city IS NOT NULL AND array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(p.city, '^\s+|\s+$', '', 'g')), '(\pL+|\PL)'), lambda x: upper(x[1]) || x[2:]), '') = array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(a.city, '^\s+|\s+$', '', 'g')), '(\pL+|\PL)'), lambda x: upper(x[1]) || x[2:]), ''))
SELECT customer_id, city, rank, store_id, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_id, city ORDER BY original) AS INTEGER) AS rank FROM matched)
WHERE rank <= 5
