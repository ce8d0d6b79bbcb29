-- Each brand's item spend per month of scanning, the month's total spend and the brand's share of it.
WITH spend AS (
  SELECT CAST(date_trunc('month', rr.dateScanned) AS DATE) AS month, br.name AS BrandName,
         CAST(sum(ri.transaction_amount) AS DECIMAL(28,2)) AS spend
  FROM rewards_receipts rr
  JOIN rewards_items_receipt ri ON ri.receipt_id = rr.receipt_id
  LEFT JOIN brand br ON br.barcode = ri.barcode
  WHERE rr.dateScanned IS NOT NULL
  GROUP BY 1, 2
), totals AS (
  SELECT month, CAST(sum(spend) AS DECIMAL(28,2)) AS month_spend FROM spend GROUP BY month
)
SELECT s.month, s.BrandName, s.spend, t.month_spend,
       CAST(s.spend AS DOUBLE) / NULLIF(CAST(t.month_spend AS DOUBLE), 0) AS share
FROM spend s JOIN totals t ON t.month = s.month
