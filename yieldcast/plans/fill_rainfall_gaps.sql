WITH rain AS (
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
), means AS (
    SELECT state, year, avg(jun) AS jun, avg(jul) AS jul, avg(aug) AS aug, avg(sep) AS sep, avg(annual_rainfall) AS annual_rainfall
    FROM rain WHERE year IS NOT NULL GROUP BY state, year
), every AS (
    SELECT s.state, y.year FROM (SELECT DISTINCT state FROM means) s, (SELECT DISTINCT year FROM means) y
), filled AS (
    SELECT e.state, e.year,
        any_value(own.jun) AS jun, avg(near.jun) AS near_jun,
        any_value(own.jul) AS jul, avg(near.jul) AS near_jul,
        any_value(own.aug) AS aug, avg(near.aug) AS near_aug,
        any_value(own.sep) AS sep, avg(near.sep) AS near_sep,
        any_value(own.annual_rainfall) AS annual_rainfall, avg(near.annual_rainfall) AS near_annual_rainfall
    FROM every e
    LEFT JOIN means own ON own.state = e.state AND own.year = e.year
    LEFT JOIN means near ON near.state = e.state AND abs(near.year - e.year) <= 5
    GROUP BY e.state, e.year
)
SELECT state, year,
    coalesce(jun, near_jun) AS jun,
    coalesce(jul, near_jul) AS jul,
    coalesce(aug, near_aug) AS aug,
    coalesce(sep, near_sep) AS sep,
    coalesce(annual_rainfall, near_annual_rainfall) AS annual_rainfall,
    coalesce(jun, near_jun) + coalesce(jul, near_jul) + coalesce(aug, near_aug) + coalesce(sep, near_sep) AS kharif_rainfall,
    concat_ws(',',
        CASE WHEN jun IS NULL AND near_jun IS NOT NULL THEN 'jun' END,
        CASE WHEN jul IS NULL AND near_jul IS NOT NULL THEN 'jul' END,
        CASE WHEN aug IS NULL AND near_aug IS NOT NULL THEN 'aug' END,
        CASE WHEN sep IS NULL AND near_sep IS NOT NULL THEN 'sep' END,
        CASE WHEN annual_rainfall IS NULL AND near_annual_rainfall IS NOT NULL THEN 'annual_rainfall' END) AS estimated
FROM filled
