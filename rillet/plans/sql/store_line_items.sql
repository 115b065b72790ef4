-- Per store: line items, summed quantity and summed value of the bronze invoices' items.
SELECT StoreID, count(*)::BIGINT AS line_items, sum(item.ItemQty)::BIGINT AS quantity,
       sum(item.TotalValue) AS total_value
FROM (SELECT StoreID, unnest(InvoiceLineItems) AS item FROM invoice_bronze WHERE StoreID IS NOT NULL)
GROUP BY StoreID
