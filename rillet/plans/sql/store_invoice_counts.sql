-- Per store: parsed landed lines and distinct invoice numbers.
WITH parsed AS (
  SELECT CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT'
                   AND json_type(line, '$.StoreID') NOT IN ('OBJECT', 'ARRAY')
              THEN json_extract_string(line, '$.StoreID') END AS StoreID,
         CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT'
                   AND json_type(line, '$.InvoiceNumber') NOT IN ('OBJECT', 'ARRAY')
              THEN json_extract_string(line, '$.InvoiceNumber') END AS InvoiceNumber
  FROM invoice_feed
  WHERE NOT regexp_full_match(line, '[ \t\r\n]*')
)
SELECT StoreID, count(*)::BIGINT AS lines, count(DISTINCT InvoiceNumber)::BIGINT AS invoices
FROM parsed WHERE StoreID IS NOT NULL GROUP BY StoreID
