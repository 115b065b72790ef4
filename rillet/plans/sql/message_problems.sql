-- Topic records whose value is null, empty, not one JSON object, or mistyped.
WITH recs AS (
  SELECT topic, "partition", "offset", value,
         CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN decode(value) END AS text
  FROM topic_messages
), docs AS (
  SELECT *, CASE WHEN json_valid(text) THEN text END AS doc FROM recs
), checked AS (
  SELECT topic, "partition", "offset",
         CASE WHEN value IS NULL THEN 'null'
              WHEN octet_length(value) = 0 THEN 'empty'
              WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'malformed'
              WHEN INVOICE_MISMATCH(doc) THEN 'type_mismatch' END AS problem
  FROM docs
)
SELECT * FROM checked WHERE problem IS NOT NULL
