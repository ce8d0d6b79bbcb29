-- Item purchases of the recent-user cohort with their brands; inner joins, repeats multiply.
SELECT u.user_id, rr.receipt_id, ri.barcode, ri.transaction_amount, br.name AS BrandName
FROM reward_users u
JOIN rewards_receipts rr ON rr.user_id = u.user_id
JOIN rewards_items_receipt ri ON ri.receipt_id = rr.receipt_id
JOIN brand br ON br.barcode = ri.barcode
WHERE u.creation_date >= TIMESTAMPTZ '2020-09-15 12:00:00+00'
