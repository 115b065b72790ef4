-- Raw tokens of every record, split at single spaces, empty tokens kept.
WITH pieces AS (
  SELECT file_id, string_split(body, '.') AS arr FROM text_drops
), records AS (
  SELECT file_id, unnest(CASE WHEN arr[len(arr)] = '' THEN arr[1:len(arr) - 1] ELSE arr END) AS value
  FROM pieces
)
SELECT file_id, unnest(string_split(value, ' ')) AS words FROM records
