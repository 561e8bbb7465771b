WITH locs AS (
  SELECT merchant, regexp_replace(unnest(regexp_extract_all(html, '(?is)<loc\b[^>]*>(.*?)</loc\s*>', 1)), '^\s+|\s+$', '', 'g') AS loc
  FROM crawled_pages WHERE page_type = 'sitemap')
SELECT DISTINCT merchant, split_part(loc, '?', 1) AS url FROM locs WHERE ends_with(loc, '/p')
