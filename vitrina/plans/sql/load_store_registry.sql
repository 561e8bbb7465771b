WITH checked AS (
  SELECT *,
    coalesce(
      CASE WHEN company_name IS NOT NULL AND company_name <> '' THEN
        CASE WHEN contains(lower(company_name), 'pawsome') THEN 'pawsome'
             WHEN contains(lower(company_name), 'zampa felice') THEN 'pawsome'
             WHEN contains(lower(company_name), 'velluto') THEN 'velluto'
             WHEN contains(lower(company_name), 'cartaverde') THEN 'cartaverde' END END,
      CASE WHEN display_name IS NOT NULL AND display_name <> '' THEN
        CASE WHEN contains(lower(display_name), 'pawsome') THEN 'pawsome'
             WHEN contains(lower(display_name), 'zampa felice') THEN 'pawsome'
             WHEN contains(lower(display_name), 'velluto') THEN 'velluto'
             WHEN contains(lower(display_name), 'cartaverde') THEN 'cartaverde' END END) AS merchant,
    CASE WHEN json_valid(coordinates) THEN TRY_CAST(json_extract_string(coordinates, '$.points[0].lat') AS DOUBLE) END AS plat,
    CASE WHEN json_valid(coordinates) THEN TRY_CAST(json_extract_string(coordinates, '$.points[0].x') AS DOUBLE) END AS px,
    CASE WHEN json_valid(coordinates) THEN TRY_CAST(json_extract_string(coordinates, '$.points[0].lng') AS DOUBLE) END AS plng,
    CASE WHEN json_valid(coordinates) THEN TRY_CAST(json_extract_string(coordinates, '$.points[0].y') AS DOUBLE) END AS py
  FROM store_registry),
coords AS (
  SELECT *, coalesce(CASE WHEN plat <> 0 THEN plat END, px) AS lat, coalesce(CASE WHEN plng <> 0 THEN plng END, py) AS lng
  FROM checked),
usable AS (SELECT * FROM coords WHERE merchant IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL)
SELECT store_ref AS store_id, merchant, display_name, company_name, lat, lng, street_name AS street, street_number,
       zip_code, place_ref
FROM usable QUALIFY row_number() OVER (PARTITION BY store_ref ORDER BY load_seq DESC) = 1
