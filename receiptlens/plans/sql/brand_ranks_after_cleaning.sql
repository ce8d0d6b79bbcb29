WITH month AS (
  SELECT receipt_id FROM rewards_receipts
  WHERE dateScanned >= TIMESTAMPTZ '2021-02-01 00:00:00+00' AND dateScanned < TIMESTAMPTZ '2021-03-01 00:00:00+00'
),
clean_items AS (
  SELECT receipt_id, CASE WHEN length(b) >= 12 THEN b ELSE lpad(b, 12, '0') END AS barcode
  FROM (SELECT receipt_id, regexp_replace(barcode, '^\s+|\s+$', '', 'g') AS b FROM (SELECT DISTINCT * FROM rewards_items_receipt))
),
clean_brand AS (
  SELECT name, CASE WHEN length(b) >= 12 THEN b ELSE lpad(b, 12, '0') END AS barcode
  FROM (SELECT name, regexp_replace(barcode, '^\s+|\s+$', '', 'g') AS b FROM (SELECT DISTINCT * FROM brand))
),
raw AS (
  SELECT b.name, count(*) AS lines, dense_rank() OVER (ORDER BY count(*) DESC) AS place
  FROM month m LEFT JOIN rewards_items_receipt i USING (receipt_id) LEFT JOIN brand b ON b.barcode = i.barcode
  GROUP BY b.name
),
clean AS (
  SELECT b.name, count(*) AS lines, dense_rank() OVER (ORDER BY count(*) DESC) AS place
  FROM (SELECT DISTINCT receipt_id FROM month) m LEFT JOIN clean_items i USING (receipt_id) LEFT JOIN clean_brand b ON b.barcode = i.barcode
  GROUP BY b.name
)
SELECT coalesce(r.name, c.name) AS BrandName, coalesce(r.lines, 0) AS raw_lines, r.place AS raw_rank,
       coalesce(c.lines, 0) AS clean_lines, c.place AS clean_rank
FROM raw r FULL JOIN clean c ON r.name IS NOT DISTINCT FROM c.name
