-- Joined lines per brand and calendar month, dense-ranked within the month.
WITH counts AS (
  SELECT date_trunc('month', rr.dateScanned) AS month_start, br.name AS BrandName, CAST(count(*) AS BIGINT) AS Number_of_Receipts
  FROM rewards_receipts rr
  LEFT JOIN rewards_items_receipt ri ON ri.receipt_id = rr.receipt_id
  LEFT JOIN brand br ON br.barcode = ri.barcode
  WHERE rr.dateScanned IS NOT NULL
  GROUP BY 1, 2
)
SELECT month_start, BrandName, Number_of_Receipts,
       CAST(dense_rank() OVER (PARTITION BY month_start ORDER BY Number_of_Receipts DESC) AS INTEGER) AS ranking
FROM counts
