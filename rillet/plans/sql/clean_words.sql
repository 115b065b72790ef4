-- Kept word occurrences: trimmed of spaces, lower-cased, ASCII letters with at most one final line terminator.
WITH pieces AS (
  SELECT file_id, string_split(body, '.') AS arr FROM text_drops
), records AS (
  SELECT file_id, unnest(CASE WHEN arr[len(arr)] = '' THEN arr[1:len(arr) - 1] ELSE arr END) AS value
  FROM pieces
), tokens AS (
  SELECT file_id, lower(trim(unnest(string_split(value, ' ')), ' ')) AS words FROM records
)
SELECT file_id, words FROM tokens
WHERE regexp_full_match(words, '[a-z]+(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?')
