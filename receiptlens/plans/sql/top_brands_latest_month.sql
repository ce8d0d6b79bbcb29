-- Top five brands by joined lines among receipts of the latest calendar month in the data.
WITH lines AS (
  SELECT br.name AS BrandName
  FROM rewards_receipts rr
  LEFT JOIN rewards_items_receipt ri ON ri.receipt_id = rr.receipt_id
  LEFT JOIN brand br ON br.barcode = ri.barcode
  WHERE rr.dateScanned >= (SELECT date_trunc('month', max(dateScanned)) FROM rewards_receipts)
), counts AS (
  SELECT BrandName, count(*) AS n FROM lines GROUP BY BrandName
), ranked AS (
  SELECT BrandName, CAST(dense_rank() OVER (ORDER BY n DESC) AS INTEGER) AS ranking FROM counts
)
SELECT BrandName, ranking FROM ranked WHERE ranking <= 5
