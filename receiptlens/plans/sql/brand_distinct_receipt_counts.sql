-- Distinct receipts and joined lines per brand in February 2021, dense-ranked by receipts.
WITH counts AS (
  SELECT br.name AS BrandName, CAST(count(DISTINCT rr.receipt_id) AS BIGINT) AS receipts, CAST(count(*) AS BIGINT) AS lines
  FROM rewards_receipts rr
  LEFT JOIN rewards_items_receipt ri ON ri.receipt_id = rr.receipt_id
  LEFT JOIN brand br ON br.barcode = ri.barcode
  WHERE rr.dateScanned >= TIMESTAMPTZ '2021-02-01 00:00:00+00' AND rr.dateScanned < TIMESTAMPTZ '2021-03-01 00:00:00+00'
  GROUP BY br.name
)
SELECT BrandName, receipts, lines, CAST(dense_rank() OVER (ORDER BY receipts DESC) AS INTEGER) AS ranking
FROM counts
