-- Days of 2024-11-25..2024-12-08 without a 'completed' status.
SELECT CAST(d.day AS DATE) AS status_date
FROM generate_series(DATE '2024-11-25', DATE '2024-12-08', INTERVAL 1 DAY) AS d(day)
WHERE NOT EXISTS (SELECT 1 FROM transform_status s
                  WHERE s.status_date = CAST(d.day AS DATE) AND s.status = 'completed')
