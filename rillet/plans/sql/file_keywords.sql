-- The ten words of each file with the highest count times log of all files over those that hold the word.
WITH kept AS (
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
), counts AS (
  SELECT file_id, words, count(*)::BIGINT AS "count" FROM kept GROUP BY file_id, words
), scored AS (
  SELECT file_id, words, "count",
         round("count" * ln((SELECT count(DISTINCT file_id) FROM counts) / count(*) OVER (PARTITION BY words)), 6) AS score
  FROM counts
)
SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY score DESC, words)::BIGINT AS position
FROM scored QUALIFY position <= 10
