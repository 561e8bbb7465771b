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
cs AS (SELECT customer_id, store_id, count(DISTINCT invoice_id) AS visits FROM clean_lines
        WHERE issued_on < TIMESTAMP '2025-12-01 00:00:00' GROUP BY 1, 2),
sim_norms AS (SELECT customer_id AS r, sqrt(sum(visits * visits)) AS n FROM cs GROUP BY 1 HAVING sqrt(sum(visits * visits)) > 0),
sim_dots AS (SELECT a.customer_id AS a, b.customer_id AS b, sum(a.visits * b.visits) AS dot
  FROM cs a JOIN cs b ON a.store_id = b.store_id AND a.customer_id <> b.customer_id
  WHERE a.visits <> 0 AND b.visits <> 0 GROUP BY 1, 2),
sim AS (SELECT d.a, d.b, round(d.dot / (na.n * nb.n), 12) AS cosine
  FROM sim_dots d JOIN sim_norms na ON na.r = d.a JOIN sim_norms nb ON nb.r = d.b)
SELECT customer_id, rank, neighbour_id, similarity FROM (
  SELECT a AS customer_id, b AS neighbour_id, cosine AS similarity,
         CAST(row_number() OVER (PARTITION BY a ORDER BY cosine DESC, b) AS INTEGER) AS rank
  FROM sim WHERE cosine > 0) WHERE rank <= 20
