-- Per user and scan month: distinct receipts, matched item lines and spend.
SELECT rr.user_id, date_trunc('month', rr.dateScanned) AS month_start,
       CAST(count(DISTINCT rr.receipt_id) AS BIGINT) AS receipts,
       CAST(count(ri.receipt_id) AS BIGINT) AS lines,
       CAST(coalesce(sum(ri.transaction_amount), 0) AS DECIMAL(28,2)) AS spend
FROM rewards_receipts rr
LEFT JOIN rewards_items_receipt ri ON ri.receipt_id = rr.receipt_id
WHERE rr.user_id IS NOT NULL AND rr.dateScanned IS NOT NULL
GROUP BY 1, 2
