-- Each month's top five brands beside their count and rank in the preceding calendar month.
WITH counts AS (
  SELECT date_trunc('month', rr.dateScanned) AS month_start, br.name AS BrandName, CAST(count(*) AS BIGINT) AS n
  FROM rewards_receipts rr
  LEFT JOIN rewards_items_receipt ri ON ri.receipt_id = rr.receipt_id
  LEFT JOIN brand br ON br.barcode = ri.barcode
  WHERE rr.dateScanned IS NOT NULL
  GROUP BY 1, 2
), ranked AS (
  SELECT month_start, BrandName, n, CAST(dense_rank() OVER (PARTITION BY month_start ORDER BY n DESC) AS INTEGER) AS r
  FROM counts
)
SELECT cur.month_start, cur.BrandName, cur.n AS Number_of_Receipts, cur.r AS ranking,
       prev.n AS prev_receipts, prev.r AS prev_rank, prev.r - cur.r AS rank_change
FROM ranked cur
LEFT JOIN ranked prev ON prev.BrandName = cur.BrandName AND prev.month_start = cur.month_start - INTERVAL 1 MONTH
WHERE cur.r <= 5
