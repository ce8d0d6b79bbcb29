-- Greatest scan time and the number of receipt rows scanned at exactly that time.
SELECT max(dateScanned) AS latest,
       CAST(count(*) FILTER (WHERE dateScanned = (SELECT max(dateScanned) FROM rewards_receipts)) AS BIGINT) AS receipts_at_latest
FROM rewards_receipts
