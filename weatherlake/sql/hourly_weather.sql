-- One wide row per station and clock hour over finite readings of the station feeds.
WITH readings AS (
    SELECT station_id, date_trunc('hour', timestamp) AS hour, parameter, value,
           CASE WHEN parameter = 'wind-direction'
                THEN floor((value - 360 * floor(value / 360) + 22.5) / 45)::INT % 8 END AS point
    FROM stored_measurements
    WHERE isfinite(value)
      AND parameter IN ('temperature', 'humidity', 'rainfall', 'wind-speed', 'wind-direction')
), points AS (
    SELECT station_id, hour, first(point ORDER BY n DESC, point) AS point
    FROM (SELECT station_id, hour, point, count(*) AS n FROM readings WHERE point IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT r.station_id, r.hour,
       avg(value) FILTER (parameter = 'temperature') AS temperature,
       min(value) FILTER (parameter = 'temperature') AS temperature_min,
       max(value) FILTER (parameter = 'temperature') AS temperature_max,
       avg(value) FILTER (parameter = 'humidity') AS humidity,
       sum(value) FILTER (parameter = 'rainfall') AS rainfall,
       avg(value) FILTER (parameter = 'wind-speed') AS wind_speed,
       max(value) FILTER (parameter = 'wind-speed') AS wind_max,
       any_value(['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][p.point + 1]) AS wind_direction
FROM readings r LEFT JOIN points p ON p.station_id = r.station_id AND p.hour = r.hour
GROUP BY r.station_id, r.hour
