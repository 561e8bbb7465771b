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
visits AS (SELECT DISTINCT customer_id, store_id, issued_on FROM clean_lines WHERE issued_on IS NOT NULL),
steps AS (
  SELECT customer_id, lag(store_id) OVER w AS store_id, store_id AS next_store_id, issued_on - lag(issued_on) OVER w AS gap
  FROM visits WINDOW w AS (PARTITION BY customer_id ORDER BY issued_on, store_id)),
pairs AS (
  SELECT store_id, next_store_id, count(*) AS moves, count(DISTINCT customer_id) AS customers
  FROM steps WHERE gap <= INTERVAL 7 DAY AND store_id <> next_store_id GROUP BY 1, 2)
SELECT store_id, next_store_id, moves, customers, moves / sum(moves) OVER (PARTITION BY store_id) AS share,
       CAST(row_number() OVER (PARTITION BY store_id ORDER BY moves DESC, next_store_id) AS INTEGER) AS rank
FROM pairs
