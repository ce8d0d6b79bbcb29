-- Every receipt with its item lines and brands; left joins, repeats multiply.
SELECT rr.receipt_id, rr.user_id, rr.dateScanned, ri.barcode, ri.transaction_amount, br.name AS BrandName
FROM rewards_receipts rr
LEFT JOIN rewards_items_receipt ri ON ri.receipt_id = rr.receipt_id
LEFT JOIN brand br ON br.barcode = ri.barcode
