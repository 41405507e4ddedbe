WITH crops AS (
    SELECT state, count(*) AS crop_rows
    FROM (SELECT trim(regexp_replace(replace(lower(state_name), '&', ' and '), '\s+', ' ', 'g')) AS state FROM crop_stats)
    WHERE state <> '' GROUP BY state
), rain AS (
    SELECT DISTINCT trim(regexp_replace(replace(lower(states_uts), '&', ' and '), '\s+', ' ', 'g')) AS name FROM rainfall_monthly
), pairs AS (
    -- every pair of states without an equal in the other file
    SELECT state, name, levenshtein(state, name) AS edits
    FROM crops, rain
    WHERE name <> '' AND state NOT IN (SELECT name FROM rain) AND name NOT IN (SELECT state FROM crops)
), ranked AS (
    SELECT *,
        min(edits) OVER (PARTITION BY state) AS nearest_name, min(edits) OVER (PARTITION BY name) AS nearest_state,
        count(*) OVER (PARTITION BY state, edits) AS names, count(*) OVER (PARTITION BY name, edits) AS states
    FROM pairs
), matched AS (
    SELECT * FROM ranked
    WHERE edits = nearest_name AND edits = nearest_state AND names = 1 AND states = 1 AND 5 * edits <= least(length(state), length(name))
)
SELECT c.state, c.crop_rows, coalesce(r.name, m.name) AS rainfall_state, CASE WHEN r.name IS NOT NULL THEN 0 ELSE m.edits END AS edits
FROM crops c LEFT JOIN rain r ON r.name = c.state LEFT JOIN matched m ON m.state = c.state
