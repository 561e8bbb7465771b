WITH r AS (
  SELECT run_id, category, clarification_acceptable AS ok, criteria AS c, coalesce(products, []) AS products,
         coalesce(stores, []) AS stores, coalesce(follow_ups, []) AS follow_ups FROM chat_runs),
m AS (SELECT *, list_transform(products, lambda p: coalesce(p.merchant, '')) AS merchants FROM r),
checks AS (
  SELECT run_id, category,
    CASE WHEN c.products_returned IS NOT NULL THEN len(products) > 0 OR (len(follow_ups) > 0 AND ok) END AS c1,
    CASE WHEN c.stores_returned IS NOT NULL THEN (len(stores) > 0) = c.stores_returned END AS c2,
    CASE WHEN c.correct_merchant IS NOT NULL AND len(products) > 0
         THEN len(list_filter(merchants, lambda x: x = c.correct_merchant)) / len(merchants) END AS ratio,
    CASE WHEN c.multi_merchant IS NOT NULL AND len(products) > 0 THEN len(list_distinct(merchants)) >= 2 END AS c4
  FROM m)
SELECT run_id, category,
       (CAST(c1 IS NOT NULL AS INT) + CAST(c2 IS NOT NULL AS INT) + CAST(ratio IS NOT NULL AS INT) + CAST(c4 IS NOT NULL AS INT)) > 0
       AND coalesce(c1, true) AND coalesce(c2, true) AND coalesce(ratio >= 0.8, true) AND coalesce(c4, true) AS success,
       CAST(ratio AS DOUBLE) AS merchant_ratio,
       CAST(CAST(c1 IS NOT NULL AS INT) + CAST(c2 IS NOT NULL AS INT) + CAST(ratio IS NOT NULL AS INT) + CAST(c4 IS NOT NULL AS INT) AS INTEGER) AS n_checks
FROM checks
