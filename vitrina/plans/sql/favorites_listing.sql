WITH ev AS (
  SELECT DISTINCT event_id, session_id, product_id, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS action, event_ts
  FROM favorite_actions WHERE lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) IN ('add', 'delete')),
last AS (
  SELECT session_id, product_id, arg_max(action, (event_ts, event_id)) AS last_action,
         max((event_ts, event_id)) FILTER (WHERE action = 'delete') AS last_delete
  FROM ev GROUP BY 1, 2),
favourites AS (
  SELECT e.session_id, e.product_id, min(e.event_ts) AS added_at
  FROM ev e JOIN last l USING (session_id, product_id)
  WHERE l.last_action = 'add' AND e.action = 'add' AND (l.last_delete IS NULL OR (e.event_ts, e.event_id) > l.last_delete)
  GROUP BY 1, 2),
products AS (
  SELECT product_id, merchant, url, name, description, price, currency, scraped_at, image_urls
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY scraped_at DESC, record_id DESC) AS rn
        FROM product_records) WHERE rn = 1)
SELECT f.session_id,
       CAST(row_number() OVER (PARTITION BY f.session_id ORDER BY f.added_at DESC, f.product_id) AS INTEGER) AS position,
       f.product_id, p.merchant, p.name, p.price, f.added_at
FROM favourites f JOIN products p USING (product_id)
