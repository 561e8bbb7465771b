WITH info AS (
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
  FROM aged)
SELECT * FROM demographics
