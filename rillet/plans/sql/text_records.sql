-- Period-delimited records of each text file; the piece after the last period only when non-empty.
WITH pieces AS (
  SELECT file_id, string_split(body, '.') AS arr FROM text_drops
)
SELECT file_id, unnest(CASE WHEN arr[len(arr)] = '' THEN arr[1:len(arr) - 1] ELSE arr END) AS value
FROM pieces
