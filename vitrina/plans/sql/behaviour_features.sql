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
b AS (SELECT customer_id, count(DISTINCT store_id) AS n, coalesce(sum(qty * unit_price), 0.0) AS spend
      FROM clean_lines GROUP BY 1)
SELECT b.customer_id,
       [CASE WHEN n <= 1 THEN 'freq:single' WHEN n <= 3 THEN 'freq:casual' WHEN n <= 8 THEN 'freq:regular' ELSE 'freq:power' END,
        CASE WHEN spend < 290 THEN 'spend:low' WHEN spend < 890 THEN 'spend:mid' ELSE 'spend:high' END,
        'ucity:' || p.primary_city] AS features
FROM b JOIN primary_city p USING (customer_id)
