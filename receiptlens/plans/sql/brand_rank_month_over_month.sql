-- February 2021's top five brands beside their count and rank in January 2021 (as of 2021-03-15 12:00 UTC).
WITH labelled AS (
  SELECT br.name AS BrandName,
         CASE WHEN rr.dateScanned >= TIMESTAMPTZ '2021-02-01 00:00:00+00' THEN 'Most Recent Month' ELSE 'Previous Month' END AS period
  FROM rewards_receipts rr
  LEFT JOIN rewards_items_receipt ri ON ri.receipt_id = rr.receipt_id
  LEFT JOIN brand br ON br.barcode = ri.barcode
  WHERE rr.dateScanned >= TIMESTAMPTZ '2021-01-01 00:00:00+00' AND rr.dateScanned < TIMESTAMPTZ '2021-03-01 00:00:00+00'
), counts AS (
  SELECT BrandName, period, CAST(count(*) AS BIGINT) AS n FROM labelled GROUP BY 1, 2
), ranked AS (
  SELECT BrandName, period, n, CAST(dense_rank() OVER (PARTITION BY period ORDER BY n DESC) AS INTEGER) AS r FROM counts
)
SELECT cur.BrandName, cur.n AS RecentMonth_Receipts, cur.r AS RecentMonth_Rank,
       COALESCE(CAST(prev.n AS VARCHAR), 'No Data for Previous Month') AS PreviousMonth_Receipts,
       COALESCE(CAST(prev.r AS VARCHAR), 'No Data for Previous Month') AS PreviousMonth_Rank
FROM ranked cur
LEFT JOIN ranked prev ON prev.BrandName = cur.BrandName AND prev.period = 'Previous Month'
WHERE cur.period = 'Most Recent Month' AND cur.r <= 5
ORDER BY cur.r
