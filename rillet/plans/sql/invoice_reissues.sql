-- Invoice numbers landed with more than one distinct content.
WITH versions AS (
  SELECT InvoiceNumber, count(*) AS copies FROM invoice_bronze
  WHERE InvoiceNumber IS NOT NULL GROUP BY ALL_FIELDS
)
SELECT InvoiceNumber AS invoice_number, count(*)::BIGINT AS versions, sum(copies)::BIGINT AS rows
FROM versions GROUP BY InvoiceNumber HAVING count(*) >= 2
