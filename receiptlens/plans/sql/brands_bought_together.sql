-- Pairs of brands named by different barcodes of one receipt, with their lift over chance.
WITH lines AS (
  SELECT DISTINCT rr.receipt_id, ri.barcode, br.name
  FROM rewards_receipts rr
  JOIN rewards_items_receipt ri ON ri.receipt_id = rr.receipt_id
  JOIN brand br ON br.barcode = ri.barcode
  WHERE br.name IS NOT NULL
), sizes AS (
  SELECT name, count(DISTINCT receipt_id) AS receipts FROM lines GROUP BY name
), pairs AS (
  SELECT a.name AS brand_a, b.name AS brand_b, count(DISTINCT a.receipt_id) AS receipts_together
  FROM lines a JOIN lines b ON a.receipt_id = b.receipt_id AND a.barcode <> b.barcode AND a.name < b.name
  GROUP BY ALL
)
SELECT brand_a, brand_b, receipts_together, sa.receipts AS receipts_a, sb.receipts AS receipts_b,
  CAST(receipts_together AS DOUBLE) * (SELECT count(DISTINCT receipt_id) FROM lines) / (CAST(sa.receipts AS DOUBLE) * sb.receipts) AS lift
FROM pairs JOIN sizes sa ON sa.name = brand_a JOIN sizes sb ON sb.name = brand_b
