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
regions(city, region) AS (VALUES ('Como','region:lake_como'), ('Lecco','region:lake_como'), ('Varese','region:lake_como'),
  ('Chiasso-Confine','region:lake_como'), ('Milano','region:milan'), ('Sesto San Giovanni','region:milan'),
  ('Bergamo','region:milan'), ('Venezia','region:venice'), ('Verona','region:venice'), ('Sirmione','region:venice'),
  ('Roma','region:rome'), ('Firenze','region:tuscany'), ('Bolzano','region:alps'), ('Merano','region:alps'),
  ('Trento','region:alps'), ('Cortina D''Ampezzo','region:alps')),
s AS (SELECT DISTINCT store_id FROM clean_lines)
SELECT s.store_id, coalesce(r.region, 'region:other') AS region,
       CASE WHEN coalesce(p.num_distinct_products, 0) < 50 THEN 'size:small'
            WHEN coalesce(p.num_distinct_products, 0) < 300 THEN 'size:medium' ELSE 'size:large' END AS size_bin,
       CASE WHEN coalesce(p.median_unit_price, 0) < 20 THEN 'price:low'
            WHEN coalesce(p.median_unit_price, 0) < 100 THEN 'price:mid' ELSE 'price:high' END AS price_bin
FROM s LEFT JOIN profiles p USING (store_id) LEFT JOIN regions r ON r.city = array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(p.city, '^\s+|\s+$', '', 'g')), '(\pL+|\PL)'), lambda x: upper(x[1]) || x[2:]), '')
