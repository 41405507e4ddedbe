-- Each raw state spelling of both files and its join key.
SELECT DISTINCT source, raw, lower(trim(raw, ' ')) AS state_key FROM (
  SELECT 'crops' AS source, state_name AS raw FROM crop_stats
  UNION ALL
  SELECT 'rainfall' AS source, states_uts AS raw FROM rainfall_monthly
) WHERE raw IS NOT NULL
