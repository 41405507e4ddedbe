-- Every state key and which file has it.
SELECT lower(trim(raw, ' ')) AS state, bool_or(source = 'crops') AS in_crops,
       bool_or(source = 'rainfall') AS in_rainfall
FROM (
  SELECT 'crops' AS source, state_name AS raw FROM crop_stats
  UNION ALL
  SELECT 'rainfall' AS source, states_uts AS raw FROM rainfall_monthly
) WHERE raw IS NOT NULL
GROUP BY 1
