-- Calls per stop in the weeks from 16 June and from 7 July 2025, date by date.
WITH dates AS (
  SELECT CAST(d AS DATE) AS d, d >= DATE '2025-07-07' AS later
  FROM (SELECT unnest(generate_series(DATE '2025-06-16', DATE '2025-06-22', INTERVAL 1 DAY)) AS d
        UNION ALL SELECT unnest(generate_series(DATE '2025-07-07', DATE '2025-07-13', INTERVAL 1 DAY)))
), running AS (
  SELECT c.service_id, x.later
  FROM calendar c JOIN dates x
    ON CAST(strftime(x.d, '%Y%m%d') AS INTEGER) BETWEEN c.start_date AND c.end_date
   AND [c.sunday, c.monday, c.tuesday, c.wednesday, c.thursday, c.friday, c.saturday][dayofweek(x.d) + 1] = 1
), calls AS (
  SELECT v.stop_id, r.later
  FROM stop_times v JOIN trips t ON v.trip_id = t.trip_id JOIN running r ON t.service_id = r.service_id
)
SELECT s.stop_id, count(*) FILTER (NOT c.later) AS calls_before, count(*) FILTER (c.later) AS calls_after,
       count(*) FILTER (c.later) - count(*) FILTER (NOT c.later) AS change
FROM (SELECT DISTINCT stop_id FROM stops) s LEFT JOIN calls c ON s.stop_id = c.stop_id
GROUP BY s.stop_id
