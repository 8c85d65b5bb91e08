-- Default-feed (day, feed) pairs of 2024-11-25..2024-12-08 with no raw document.
SELECT CAST(d.day AS DATE) AS source_date, f.parameter
FROM feed_registry f,
     generate_series(DATE '2024-11-25', DATE '2024-12-08', INTERVAL 1 DAY) AS d(day)
WHERE f.default_feed
  AND NOT EXISTS (SELECT 1 FROM raw_documents r
                  WHERE r.parameter = f.parameter AND r.source_date = CAST(d.day AS DATE))
