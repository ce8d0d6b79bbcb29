-- Label receipts scanned in the last complete month before 2021-03-15 12:00 UTC, or the month before.
SELECT receipt_id, dateScanned,
       CASE WHEN dateScanned >= TIMESTAMPTZ '2021-02-01 00:00:00+00' AND dateScanned < TIMESTAMPTZ '2021-03-01 00:00:00+00' THEN 'Most Recent Month'
            WHEN dateScanned >= TIMESTAMPTZ '2021-01-01 00:00:00+00' AND dateScanned < TIMESTAMPTZ '2021-02-01 00:00:00+00' THEN 'Previous Month'
       END AS period
FROM rewards_receipts
