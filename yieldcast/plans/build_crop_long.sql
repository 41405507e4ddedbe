-- Long crop rows of every history message: one per message and complete crop family.
WITH
msg AS (
  SELECT decode(value) AS j FROM crop_topic
  WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
),
keys AS (
  SELECT DISTINCT unnest(json_keys(j)) AS k FROM msg
),
used AS (
  SELECT left(k, length(k) - 13) AS p, k AS area_key FROM keys
  WHERE suffix(k, '_area_1000_ha')
    AND left(k, length(k) - 13) || '_production_1000_tons' IN (SELECT k FROM keys)
    AND left(k, length(k) - 13) || '_yield_kg_per_ha' IN (SELECT k FROM keys)
),
text_rows AS (
  SELECT json_extract_string(m.j, 'state_name') AS state,
         json_extract_string(m.j, 'dist_name') AS district,
         json_extract_string(m.j, 'year') AS year,
         upper(replace(u.p, '_', ' ')) AS crop,
         json_extract_string(m.j, u.area_key) AS area,
         json_extract_string(m.j, u.p || '_production_1000_tons') AS production,
         json_extract_string(m.j, u.p || '_yield_kg_per_ha') AS yield
  FROM msg m CROSS JOIN used u
),
typed AS (
  SELECT state, district, TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(trim(year, ' '), '\.[0-9]+$', ''), '[+-]?[0-9]+') THEN regexp_replace(trim(year, ' '), '\.[0-9]+$', '') END AS INTEGER) AS year, crop,
         CASE WHEN regexp_full_match(trim(area, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(area, ' ') AS DOUBLE) END AS area,
         CASE WHEN regexp_full_match(trim(production, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(production, ' ') AS DOUBLE) END AS production,
         CASE WHEN regexp_full_match(trim(yield, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(yield, ' ') AS DOUBLE) END AS yield
  FROM text_rows
),
long_rows AS (
  SELECT * FROM typed
  WHERE state IS NOT NULL AND district IS NOT NULL AND year IS NOT NULL AND crop IS NOT NULL
    AND area IS NOT NULL AND production IS NOT NULL AND yield IS NOT NULL
    AND NOT isnan(area) AND NOT isnan(production) AND NOT isnan(yield)
)
SELECT state, district, year, crop, area, production, yield FROM long_rows
