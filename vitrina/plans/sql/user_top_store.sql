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
q AS (SELECT DISTINCT lower(regexp_replace(customer_ref, '^\s+|\s+$', '', 'g')) AS customer_id FROM request_log
      WHERE endpoint = 'profile_panel' AND customer_ref IS NOT NULL),
per AS (SELECT customer_id, store_id, count(*) AS lines FROM clean_lines WHERE customer_id IN (SELECT customer_id FROM q)
        GROUP BY 1, 2)
SELECT customer_id, store_id AS top_store, lines FROM per
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY lines DESC, store_id) = 1
