-- Line items in the landed lines: elements of every parsed InvoiceLineItems array.
SELECT coalesce(sum(json_array_length(line, '$.InvoiceLineItems')), 0)::BIGINT AS line_items
FROM invoice_feed
WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line, '$.InvoiceLineItems') = 'ARRAY'
