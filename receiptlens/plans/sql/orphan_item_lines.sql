-- Item lines whose receipt id is NULL or matches no receipt.
SELECT ri.receipt_id, ri.barcode, ri.transaction_amount, ri.quantity_purchased, ri.description
FROM rewards_items_receipt ri
WHERE NOT EXISTS (SELECT 1 FROM rewards_receipts rr WHERE rr.receipt_id = ri.receipt_id)
