-- Per stop and weekday: arrivals over the first-to-last span, per hour.
WITH st AS (
  SELECT trip_id, stop_id,
         regexp_replace(arrival_time, '^\s+|\s+$', '', 'g') AS a
  FROM stop_times
), secs AS (
  SELECT trip_id, stop_id,
         CASE WHEN regexp_matches(a, '^([0-9]+):([0-5][0-9]):([0-5][0-9])$') THEN
           TRY_CAST(regexp_extract(a, '^([0-9]+):([0-5][0-9]):([0-5][0-9])$', 1) AS BIGINT) * 3600
           + TRY_CAST(regexp_extract(a, '^([0-9]+):([0-5][0-9]):([0-5][0-9])$', 2) AS BIGINT) * 60
           + TRY_CAST(regexp_extract(a, '^([0-9]+):([0-5][0-9]):([0-5][0-9])$', 3) AS BIGINT)
         END AS arrival_s
  FROM st
), days AS (
  SELECT service_id, 'monday' AS day_of_week FROM calendar WHERE monday = 1
  UNION ALL SELECT service_id, 'tuesday' FROM calendar WHERE tuesday = 1
  UNION ALL SELECT service_id, 'wednesday' FROM calendar WHERE wednesday = 1
  UNION ALL SELECT service_id, 'thursday' FROM calendar WHERE thursday = 1
  UNION ALL SELECT service_id, 'friday' FROM calendar WHERE friday = 1
  UNION ALL SELECT service_id, 'saturday' FROM calendar WHERE saturday = 1
  UNION ALL SELECT service_id, 'sunday' FROM calendar WHERE sunday = 1
), summary AS (
  SELECT s.stop_id, d.day_of_week, count(s.arrival_s) AS n,
         max(s.arrival_s) - min(s.arrival_s) AS w
  FROM secs s JOIN trips t ON s.trip_id = t.trip_id
              JOIN days d ON t.service_id = d.service_id
  GROUP BY s.stop_id, d.day_of_week
)
SELECT stop_id, day_of_week,
       CASE WHEN n > 0 THEN w END AS service_window_s,
       CASE WHEN n = 0 THEN NULL
            WHEN w = 0 THEN n::DOUBLE
            ELSE ((2 * n * 36000000 + w) // (2 * w)) / 10000.0 END AS daily_frequency_per_hour
FROM summary
