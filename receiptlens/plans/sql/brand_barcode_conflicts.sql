-- Barcodes on two or more brand rows with their sorted distinct names.
SELECT barcode, CAST(count(*) AS BIGINT) AS brand_rows, CAST(count(DISTINCT name) AS BIGINT) AS distinct_names,
       list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names
FROM brand GROUP BY barcode HAVING count(*) >= 2
