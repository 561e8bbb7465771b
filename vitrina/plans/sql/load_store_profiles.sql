WITH profiles AS (
  SELECT store_ref AS store_id, merchant_ref AS merchant_id, merchant_name, merchant_city AS city,
         revenue_items_sum AS revenue, num_invoices, num_distinct_products, median_unit_price
  FROM (SELECT *, row_number() OVER (PARTITION BY store_ref ORDER BY load_seq DESC) AS rn
        FROM store_profile_rows)
  WHERE rn = 1)
SELECT * FROM profiles
