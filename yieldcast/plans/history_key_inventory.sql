-- Every distinct top-level key of the history JSON objects.
WITH
msg AS (
  SELECT decode(value) AS j FROM crop_topic
  WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
)
SELECT DISTINCT unnest(json_keys(j)) AS key FROM msg
