-- Default-feed (feed, day) pairs of 2024-11-25..2024-12-08 not in the download ledger.
SELECT f.parameter, CAST(d.day AS DATE) AS source_date
FROM feed_registry f,
     generate_series(DATE '2024-11-25', DATE '2024-12-08', INTERVAL 1 DAY) AS d(day)
WHERE f.default_feed
  AND NOT EXISTS (SELECT 1 FROM download_ledger l
                  WHERE l.parameter = f.parameter AND l.source_date = CAST(d.day AS DATE))
