-- Item spend and joined lines per brand by the month the buying users were created.
SELECT date_trunc('month', u.creation_date) AS signup_month, br.name AS BrandName,
       CAST(sum(ri.transaction_amount) AS DECIMAL(28,2)) AS spend, CAST(count(*) AS BIGINT) AS lines
FROM reward_users u
JOIN rewards_receipts rr ON rr.user_id = u.user_id
JOIN rewards_items_receipt ri ON ri.receipt_id = rr.receipt_id
JOIN brand br ON br.barcode = ri.barcode
WHERE u.creation_date IS NOT NULL
GROUP BY 1, 2
