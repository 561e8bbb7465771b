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
info AS (
  SELECT lower(regexp_replace(customer_ref, '^\s+|\s+$', '', 'g')) AS customer_id, date_of_birth
  FROM customer_info
  QUALIFY row_number() OVER (PARTITION BY lower(regexp_replace(customer_ref, '^\s+|\s+$', '', 'g')) ORDER BY info_row) = 1),
people AS (
  SELECT customer_id,
         CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_of_birth AS DATE) END AS birth
  FROM info),
countries AS (
  SELECT lower(regexp_replace(customer_ref, '^\s+|\s+$', '', 'g')) AS customer_id,
         arg_min(passport_country, export_row) FILTER (WHERE passport_country IS NOT NULL) AS passport,
         arg_min(residency_country, export_row) FILTER (WHERE residency_country IS NOT NULL) AS residency
  FROM invoice_lines GROUP BY 1),
aged AS (
  SELECT p.customer_id,
         CASE WHEN birth IS NOT NULL THEN
           CAST(least(greatest(floor(date_diff('day', birth, DATE '2026-03-12') / 365), 16), 100) AS INTEGER) END AS age,
         passport, residency
  FROM people p JOIN countries c USING (customer_id)),
demographics AS (
  SELECT customer_id, age,
         CASE WHEN age IS NULL THEN 'age:unknown' WHEN age <= 25 THEN 'age:18-25' WHEN age <= 35 THEN 'age:26-35'
              WHEN age <= 50 THEN 'age:36-50' WHEN age <= 65 THEN 'age:51-65' ELSE 'age:65+' END AS age_bin,
         coalesce(upper(regexp_replace(passport, '^\s+|\s+$', '', 'g')), '') AS nationality,
         coalesce(upper(regexp_replace(residency, '^\s+|\s+$', '', 'g')), '') AS residency,
         CASE WHEN residency IS NULL OR upper(regexp_replace(residency, '^\s+|\s+$', '', 'g')) = '' THEN 'tourist:international'
              WHEN upper(regexp_replace(residency, '^\s+|\s+$', '', 'g')) = 'IT' THEN 'tourist:domestic'
              WHEN upper(regexp_replace(residency, '^\s+|\s+$', '', 'g')) IN ('CH','AT','FR','SI','SM','HR','ME','AL') THEN 'tourist:cross_border'
              ELSE 'tourist:international' END AS tourist_type
  FROM aged),
labels AS (
  SELECT c.customer_id,
         CASE WHEN coalesce(d.nationality, '') <> '' THEN 'nat:' || d.nationality ELSE 'nat:unknown' END AS nat,
         CASE WHEN coalesce(d.age_bin, '') <> '' THEN d.age_bin ELSE 'age:unknown' END AS age,
         CASE WHEN coalesce(d.tourist_type, '') <> '' THEN d.tourist_type ELSE 'tourist:international' END AS tourist
  FROM (SELECT DISTINCT customer_id FROM (SELECT customer_id FROM cs UNION SELECT customer_id FROM cases)) c LEFT JOIN demographics d USING (customer_id)),
keyed AS (
  SELECT cs.*, l.nat || '|' || l.age || '|' || l.tourist AS seg, 'full' AS level FROM cs JOIN labels l USING (customer_id)
  UNION ALL SELECT cs.*, l.nat || '|' || l.age, 'nat_age' FROM cs JOIN labels l USING (customer_id)
  UNION ALL SELECT cs.*, l.nat, 'nat' FROM cs JOIN labels l USING (customer_id)
  UNION ALL SELECT cs.*, '', 'global' FROM cs),
segments AS (
  SELECT k.level, k.seg AS segment, k.store_id, sum(k.visits) AS visits, max(s.n) AS segment_customers
  FROM keyed k JOIN (SELECT level, seg, count(DISTINCT customer_id) AS n FROM keyed GROUP BY 1, 2) s
    ON s.level = k.level AND s.seg = k.seg
  GROUP BY 1, 2, 3),
cn AS (SELECT customer_id, unnest(new_stores) AS store_id FROM cases),
kept AS (SELECT * FROM cases WHERE customer_id IN (SELECT customer_id FROM cn WHERE store_id IN (SELECT store_id FROM cs))),
sizes AS (SELECT DISTINCT level, segment, segment_customers FROM segments),
options AS (
  SELECT k.customer_id, k.train_stores, o.level, o.segment, o.ord
  FROM kept k JOIN labels l USING (customer_id),
  LATERAL (VALUES ('full', l.nat || '|' || l.age || '|' || l.tourist, 0), ('nat_age', l.nat || '|' || l.age, 1),
                  ('nat', l.nat, 2), ('global', '', 3)) o(level, segment, ord)),
chosen AS (
  SELECT o.* FROM options o LEFT JOIN sizes s ON s.level = o.level AND s.segment = o.segment
  WHERE o.level = 'global' OR coalesce(s.segment_customers, 0) >= 20
  QUALIFY row_number() OVER (PARTITION BY o.customer_id ORDER BY o.ord) = 1)
SELECT customer_id, rank, store_id, score, level FROM (
  SELECT c.customer_id, g.store_id, CAST(g.visits AS BIGINT) AS score, c.level,
         CAST(row_number() OVER (PARTITION BY c.customer_id ORDER BY g.visits DESC, g.store_id) AS INTEGER) AS rank
  FROM chosen c JOIN segments g ON g.level = c.level AND g.segment = c.segment
  WHERE NOT list_contains(c.train_stores, g.store_id))
WHERE rank <= 10
