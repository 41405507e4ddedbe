-- The rainfall file cleaned to state, year, monsoon months, annual total and monsoon total.
WITH
rain AS (
  SELECT lower(trim(states_uts, ' ')) AS state, TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(trim(year, ' '), '\.[0-9]+$', ''), '[+-]?[0-9]+') THEN regexp_replace(trim(year, ' '), '\.[0-9]+$', '') END AS INTEGER) AS year,
         CASE WHEN regexp_full_match(trim(jun, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(jun, ' ') AS DOUBLE) END AS jun, CASE WHEN regexp_full_match(trim(jul, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(jul, ' ') AS DOUBLE) END AS jul, CASE WHEN regexp_full_match(trim(aug, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(aug, ' ') AS DOUBLE) END AS aug, CASE WHEN regexp_full_match(trim(sep, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sep, ' ') AS DOUBLE) END AS sep,
         CASE WHEN regexp_full_match(trim(annual, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(annual, ' ') AS DOUBLE) END AS annual_rainfall
  FROM rainfall_monthly
),
seasonal AS (
  SELECT state, year, jun, jul, aug, sep, annual_rainfall, jun + jul + aug + sep AS kharif_rainfall FROM rain
)
SELECT * FROM (SELECT state, year, jun, jul, aug, sep, annual_rainfall, jun + jul + aug + sep AS kharif_rainfall FROM rain)
