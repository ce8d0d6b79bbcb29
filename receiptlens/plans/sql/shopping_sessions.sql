WITH scans AS (SELECT user_id, dateScanned, receipt_id FROM rewards_receipts WHERE user_id IS NOT NULL AND dateScanned IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN dateScanned - lag(dateScanned) OVER w < INTERVAL 12 HOUR THEN 0 ELSE 1 END AS opens
  FROM scans WINDOW w AS (PARTITION BY user_id ORDER BY dateScanned)
),
placed AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY dateScanned ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT user_id, min(dateScanned) AS session_start, max(dateScanned) AS session_end, count(DISTINCT receipt_id) AS receipts
FROM placed GROUP BY user_id, session
