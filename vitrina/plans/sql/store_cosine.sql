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
sp AS (SELECT store_id, product_id, coalesce(sum(qty), 0.0) AS value FROM clean_lines
        WHERE issued_on < TIMESTAMP '2025-12-01 00:00:00' GROUP BY 1, 2),
sim_norms AS (SELECT store_id AS r, sqrt(sum(value * value)) AS n FROM sp GROUP BY 1 HAVING sqrt(sum(value * value)) > 0),
sim_dots AS (SELECT a.store_id AS a, b.store_id AS b, sum(a.value * b.value) AS dot
  FROM sp a JOIN sp b ON a.product_id = b.product_id AND a.store_id <> b.store_id
  WHERE a.value <> 0 AND b.value <> 0 GROUP BY 1, 2),
sim AS (SELECT d.a, d.b, round(d.dot / (na.n * nb.n), 12) AS cosine
  FROM sim_dots d JOIN sim_norms na ON na.r = d.a JOIN sim_norms nb ON nb.r = d.b)
SELECT a AS store_a, b AS store_b, cosine FROM sim
