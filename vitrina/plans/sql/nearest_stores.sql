WITH stores AS (
  SELECT * FROM (
    SELECT store_ref AS store_id, display_name, street_name, street_number, zip_code, load_seq,
      coalesce(
        CASE WHEN company_name IS NOT NULL AND company_name <> '' THEN
          CASE WHEN contains(lower(company_name), 'pawsome') THEN 'pawsome' WHEN contains(lower(company_name), 'zampa felice') THEN 'pawsome'
               WHEN contains(lower(company_name), 'velluto') THEN 'velluto' WHEN contains(lower(company_name), 'cartaverde') THEN 'cartaverde' END END,
        CASE WHEN display_name IS NOT NULL AND display_name <> '' THEN
          CASE WHEN contains(lower(display_name), 'pawsome') THEN 'pawsome' WHEN contains(lower(display_name), 'zampa felice') THEN 'pawsome'
               WHEN contains(lower(display_name), 'velluto') THEN 'velluto' WHEN contains(lower(display_name), 'cartaverde') THEN 'cartaverde' END END) AS merchant,
      coalesce(CASE WHEN TRY_CAST(json_extract_string(coordinates, '$.points[0].lat') AS DOUBLE) <> 0
                    THEN TRY_CAST(json_extract_string(coordinates, '$.points[0].lat') AS DOUBLE) END,
               TRY_CAST(json_extract_string(coordinates, '$.points[0].x') AS DOUBLE)) AS s_lat,
      coalesce(CASE WHEN TRY_CAST(json_extract_string(coordinates, '$.points[0].lng') AS DOUBLE) <> 0
                    THEN TRY_CAST(json_extract_string(coordinates, '$.points[0].lng') AS DOUBLE) END,
               TRY_CAST(json_extract_string(coordinates, '$.points[0].y') AS DOUBLE)) AS s_lng
    FROM store_registry WHERE json_valid(coordinates))
  WHERE merchant IS NOT NULL AND s_lat IS NOT NULL AND s_lng IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY load_seq DESC) = 1),
q AS (SELECT request_id, merchant, lat, lng FROM request_log WHERE endpoint = 'nearest_stores'),
m AS (
  SELECT q.request_id, s.store_id, s.merchant, s.display_name, q.lat, q.lng,
         regexp_replace(coalesce(s.street_name, '') || ' ' || coalesce(s.street_number, '') || ', ' || coalesce(s.zip_code, ''),
                        '^[\s,]+|[\s,]+$', '', 'g') AS address,
         CASE WHEN q.lat IS NOT NULL AND q.lng IS NOT NULL THEN
           round(2 * 6371.0 * atan2(sqrt(pow(sin(radians(s.s_lat - q.lat) / 2), 2) + cos(radians(q.lat)) * cos(radians(s.s_lat)) * pow(sin(radians(s.s_lng - q.lng) / 2), 2)),
                                    sqrt(1 - (pow(sin(radians(s.s_lat - q.lat) / 2), 2) + cos(radians(q.lat)) * cos(radians(s.s_lat)) * pow(sin(radians(s.s_lng - q.lng) / 2), 2)))), 1) END AS distance_km
  FROM q JOIN stores s ON q.merchant IS NULL OR q.merchant = s.merchant),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY distance_km, store_id) AS INTEGER) AS rank FROM m)
SELECT request_id, rank, store_id, merchant, display_name, address, distance_km FROM ranked
WHERE (lat IS NOT NULL AND lng IS NOT NULL AND rank <= 10) OR ((lat IS NULL OR lng IS NULL) AND rank <= 20)
