-- Landed lines that are not one JSON object, or where a declared field holds a value of the wrong kind.
WITH lines AS (
  SELECT feed_id, file_name, line_no, line, CASE WHEN json_valid(line) THEN line END AS doc
  FROM invoice_feed
  WHERE NOT regexp_full_match(line, '[ \t\r\n]*')
), checked AS (
  SELECT *, CASE WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'malformed'
                 WHEN INVOICE_MISMATCH(doc) THEN 'type_mismatch' END AS reason
  FROM lines
)
SELECT feed_id, file_name, line_no, reason, line FROM checked WHERE reason IS NOT NULL
