-- One text row per crop-file row and complete family, before any cast.
WITH
msg AS (
  SELECT to_json(c) AS j FROM crop_stats c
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
)
SELECT state, district, year, crop, area, production, yield FROM text_rows
