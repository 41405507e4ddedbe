-- Each area column of the crop file, its crop, and whether the family is complete.
WITH
header AS (
  SELECT DISTINCT unnest(json_keys(to_json(c))) AS name FROM (SELECT * FROM crop_stats LIMIT 1) c
)
SELECT name AS area_column,
       upper(replace(left(name, length(name) - 13), '_', ' ')) AS crop,
       (left(name, length(name) - 13) || '_production_1000_tons' IN (SELECT name FROM header)
        AND left(name, length(name) - 13) || '_yield_kg_per_ha' IN (SELECT name FROM header)) AS usable
FROM header
WHERE suffix(name, '_area_1000_ha')
