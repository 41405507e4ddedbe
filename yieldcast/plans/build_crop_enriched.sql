-- Enriched crop rows: rainfall, soil indices, complete rows only.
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
),
rain AS (
  SELECT lower(trim(states_uts, ' ')) AS state, TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(trim(year, ' '), '\.[0-9]+$', ''), '[+-]?[0-9]+') THEN regexp_replace(trim(year, ' '), '\.[0-9]+$', '') END AS INTEGER) AS year,
         CASE WHEN regexp_full_match(trim(jun, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(jun, ' ') AS DOUBLE) END AS jun, CASE WHEN regexp_full_match(trim(jul, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(jul, ' ') AS DOUBLE) END AS jul, CASE WHEN regexp_full_match(trim(aug, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(aug, ' ') AS DOUBLE) END AS aug, CASE WHEN regexp_full_match(trim(sep, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sep, ' ') AS DOUBLE) END AS sep,
         CASE WHEN regexp_full_match(trim(annual, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(annual, ' ') AS DOUBLE) END AS annual_rainfall
  FROM rainfall_monthly
),
seasonal AS (
  SELECT state, year, jun, jul, aug, sep, annual_rainfall, jun + jul + aug + sep AS kharif_rainfall FROM rain
),
crops AS (
  SELECT lower(trim(state, ' ')) AS state, district, year, crop, area, production, yield FROM long_rows
),
joined AS (
  SELECT c.state, c.year, c.district, c.crop, c.area, c.production, c.yield,
         s.jun, s.jul, s.aug, s.sep, s.annual_rainfall, s.kharif_rainfall
  FROM crops c LEFT JOIN (SELECT *, jun + jul + aug + sep AS kharif_rainfall FROM rain) s ON c.state = s.state AND c.year = s.year
),
soil AS (
  SELECT *, round(kharif_rainfall / 1000.0::DOUBLE + ('0x' || substr(md5('moisture' || '|' || state || '|' || district || '|' || CAST(year AS VARCHAR) || '|' || crop), 1, 8))::BIGINT / 4294967296.0::DOUBLE * 0.2::DOUBLE, 3) AS soil_moisture_index,
            round(annual_rainfall / 3000.0::DOUBLE + ('0x' || substr(md5('quality' || '|' || state || '|' || district || '|' || CAST(year AS VARCHAR) || '|' || crop), 1, 8))::BIGINT / 4294967296.0::DOUBLE * 0.3::DOUBLE, 3) AS soil_quality_index
  FROM joined
),
enriched AS (
  SELECT state, district, year, crop, area, production, annual_rainfall, kharif_rainfall,
         soil_moisture_index, soil_quality_index, yield
  FROM soil
  WHERE state IS NOT NULL AND district IS NOT NULL AND year IS NOT NULL AND crop IS NOT NULL
    AND area IS NOT NULL AND production IS NOT NULL AND annual_rainfall IS NOT NULL
    AND kharif_rainfall IS NOT NULL AND soil_moisture_index IS NOT NULL
    AND soil_quality_index IS NOT NULL AND yield IS NOT NULL
    AND NOT isnan(area) AND NOT isnan(production) AND NOT isnan(annual_rainfall)
    AND NOT isnan(kharif_rainfall) AND NOT isnan(soil_moisture_index)
    AND NOT isnan(soil_quality_index) AND NOT isnan(yield)
)
SELECT * FROM enriched
