-- Folded brand names with two or more stored spellings.
WITH named AS (
  SELECT name, barcode, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS folded_name FROM brand WHERE name IS NOT NULL
)
SELECT folded_name, list_sort(list(DISTINCT name)) AS variants, CAST(count(DISTINCT barcode) AS BIGINT) AS barcodes
FROM named GROUP BY folded_name HAVING count(DISTINCT name) >= 2
