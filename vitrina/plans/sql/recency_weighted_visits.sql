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
ref AS (SELECT max(issued_on) AS t FROM clean_lines),
pairs AS (SELECT customer_id, store_id, count(DISTINCT invoice_id) AS visits, max(issued_on) AS last_visit
          FROM clean_lines WHERE issued_on IS NOT NULL GROUP BY 1, 2)
SELECT customer_id, store_id, visits, last_visit,
       visits * exp(-greatest((epoch_us(ref.t) - epoch_us(last_visit)) / 86400e6, 0.0) / 180.0) AS weight
FROM pairs, ref
