-- Joined lines per brand over the whole history, dense-ranked.
WITH counts AS (
  SELECT br.name AS BrandName, CAST(count(*) AS BIGINT) AS Number_of_Receipts
  FROM rewards_receipts rr
  LEFT JOIN rewards_items_receipt ri ON ri.receipt_id = rr.receipt_id
  LEFT JOIN brand br ON br.barcode = ri.barcode
  GROUP BY br.name
)
SELECT BrandName, Number_of_Receipts, CAST(dense_rank() OVER (ORDER BY Number_of_Receipts DESC) AS INTEGER) AS ranking
FROM counts
