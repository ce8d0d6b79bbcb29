-- Item spend per brand in every month of scanning, dense-ranked within the month, NULL spend last.
WITH spend AS (
  SELECT CAST(date_trunc('month', rr.dateScanned) AS DATE) AS month, br.name AS BrandName,
         CAST(sum(ri.transaction_amount) AS DECIMAL(28,2)) AS spend
  FROM rewards_receipts rr
  JOIN rewards_items_receipt ri ON ri.receipt_id = rr.receipt_id
  LEFT JOIN brand br ON br.barcode = ri.barcode
  WHERE rr.dateScanned IS NOT NULL
  GROUP BY 1, 2
)
SELECT month, BrandName, spend,
       CAST(dense_rank() OVER (PARTITION BY month ORDER BY spend DESC NULLS LAST) AS INTEGER) AS spend_rank
FROM spend
