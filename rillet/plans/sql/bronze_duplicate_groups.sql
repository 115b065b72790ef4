-- Groups of identical bronze rows (all 17 fields) with at least two members.
SELECT InvoiceNumber AS invoice_number, count(*)::BIGINT AS copies
FROM invoice_bronze
WHERE InvoiceNumber IS NOT NULL
GROUP BY ALL_FIELDS
HAVING count(*) >= 2
