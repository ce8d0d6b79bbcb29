-- Item barcodes matching no brand barcode; trimmed_match tells whether stripping and zero-padding to 12 would match.
WITH per_barcode AS (
  SELECT barcode, CAST(count(*) AS BIGINT) AS lines, CAST(sum(transaction_amount) AS DECIMAL(28,2)) AS amount
  FROM rewards_items_receipt WHERE barcode IS NOT NULL GROUP BY barcode
), unmatched AS (
  SELECT p.*, regexp_replace(p.barcode, '^\s+|\s+$', '', 'g') AS stripped
  FROM per_barcode p WHERE p.barcode NOT IN (SELECT barcode FROM brand)
)
SELECT barcode, lines, amount,
       (CASE WHEN length(stripped) >= 12 THEN stripped ELSE lpad(stripped, 12, '0') END) IN (SELECT barcode FROM brand) AS trimmed_match
FROM unmatched
