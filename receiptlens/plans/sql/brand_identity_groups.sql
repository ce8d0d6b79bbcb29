-- Barcodes grouped through shared folded brand names, to the transitive closure.
WITH RECURSIVE edges AS (
  SELECT DISTINCT barcode, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS folded FROM brand WHERE name IS NOT NULL
), reach(barcode, other) AS (
  SELECT DISTINCT barcode, barcode FROM brand
  UNION
  SELECT r.barcode, e2.barcode
  FROM reach r JOIN edges e1 ON e1.barcode = r.other JOIN edges e2 ON e2.folded = e1.folded
)
SELECT barcode, min(other) AS group_id, CAST(count(DISTINCT other) AS BIGINT) AS group_size FROM reach GROUP BY barcode
