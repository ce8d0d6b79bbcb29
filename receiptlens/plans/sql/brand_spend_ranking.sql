-- All brands ranked by the recent-user cohort's total spend, gaps after ties, NULL totals last.
WITH spend AS (
  SELECT br.name AS BrandName, CAST(sum(ri.transaction_amount) AS DECIMAL(28,2)) AS TotalSpend
  FROM reward_users u
  JOIN rewards_receipts rr ON rr.user_id = u.user_id
  JOIN rewards_items_receipt ri ON ri.receipt_id = rr.receipt_id
  JOIN brand br ON br.barcode = ri.barcode
  WHERE u.creation_date >= TIMESTAMPTZ '2020-09-15 12:00:00+00'
  GROUP BY br.name
)
SELECT BrandName, TotalSpend, CAST(rank() OVER (ORDER BY TotalSpend DESC NULLS LAST) AS INTEGER) AS ranking FROM spend
