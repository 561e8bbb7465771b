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
per AS (SELECT l.customer_id, p.city, count(*) AS lines FROM clean_lines l JOIN profiles p USING (store_id) GROUP BY 1, 2),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY lines DESC, city ASC NULLS LAST) AS r
                        FROM per) WHERE r = 1),
primary_city AS (
  SELECT c.customer_id, coalesce(best.city, 'unknown') AS primary_city
  FROM (SELECT DISTINCT customer_id FROM clean_lines) c LEFT JOIN best USING (customer_id)),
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
  FROM (SELECT DISTINCT customer_id FROM clean_lines) c LEFT JOIN demographics d USING (customer_id)),
b AS (SELECT customer_id, count(DISTINCT store_id) AS n, coalesce(sum(qty * unit_price), 0.0) AS spend
      FROM clean_lines GROUP BY 1)
SELECT b.customer_id,
       [CASE WHEN n <= 1 THEN 'freq:single' WHEN n <= 3 THEN 'freq:casual' WHEN n <= 8 THEN 'freq:regular' ELSE 'freq:power' END,
        CASE WHEN spend < 290 THEN 'spend:low' WHEN spend < 890 THEN 'spend:mid' ELSE 'spend:high' END,
        'ucity:' || array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(p.primary_city, '^\s+|\s+$', '', 'g')), '(\pL+|\PL)'), lambda x: upper(x[1]) || x[2:]), ''), l.nat, l.age, l.tourist] AS features
FROM b JOIN primary_city p USING (customer_id) JOIN labels l USING (customer_id)
