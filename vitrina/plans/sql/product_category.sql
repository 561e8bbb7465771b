WITH products AS (
  SELECT product_id, merchant, url, name, description, price, currency, scraped_at, image_urls
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY scraped_at DESC, record_id DESC) AS rn
        FROM product_records) WHERE rn = 1),
cats(merchant, words) AS (VALUES
  ('pawsome', ['crocchette', 'umido', 'lettiera', 'guinzaglio', 'cuccia', 'snack', 'antiparassitario', 'gioco']),
  ('velluto', ['abito', 'gonna', 'giacca', 'maglia', 'borsa', 'camicia', 'pantalone', 'cappotto']),
  ('cartaverde', ['quaderno', 'penna', 'agenda', 'zaino', 'astuccio', 'matita', 'raccoglitore', 'colla'])),
slugged AS (
  SELECT p.product_id, p.merchant, lower(p.name) AS lname, coalesce(c.words, []) AS words,
         list_filter(string_split(CASE WHEN regexp_matches(split_part(p.url, '?', 1), '^[A-Za-z][A-Za-z0-9+.-]*://')
                                       THEN regexp_extract(split_part(p.url, '?', 1), '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*(.*)$', 1)
                                       ELSE split_part(p.url, '?', 1) END, '/'), lambda s: s <> '' AND s <> 'p' AND NOT regexp_full_match(s, '[0-9]+')) AS segs
  FROM products p LEFT JOIN cats c USING (merchant)),
categorised AS (
  SELECT product_id, merchant,
         CASE WHEN len(segs) > 0 AND list_contains(words, lower(split_part(segs[-1], '-', 1))) THEN lower(split_part(segs[-1], '-', 1)) END AS from_slug,
         list_filter(words, lambda w: contains(lname, w))[1] AS from_name
  FROM slugged),
categories AS (SELECT product_id, merchant, coalesce(from_slug, from_name) AS category,
                      CASE WHEN from_slug IS NOT NULL THEN 'slug' WHEN from_name IS NOT NULL THEN 'name' END AS source
               FROM categorised)
SELECT * FROM categories
