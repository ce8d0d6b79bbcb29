-- Receipt ids with no item lines, with their row count.
SELECT receipt_id, CAST(count(*) AS BIGINT) AS receipt_rows
FROM rewards_receipts rr
WHERE NOT EXISTS (SELECT 1 FROM rewards_items_receipt ri WHERE ri.receipt_id = rr.receipt_id)
GROUP BY receipt_id
