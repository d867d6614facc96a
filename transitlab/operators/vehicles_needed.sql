-- Per route and weekday: trips, most under way at once, when first, hours run.
-- Every start of a trip is compared with all trips of its route and day.
WITH st AS (
  SELECT trip_id,
         regexp_replace(arrival_time, '^\s+|\s+$', '', 'g') AS a,
         regexp_replace(departure_time, '^\s+|\s+$', '', 'g') AS d
  FROM stop_times
), secs AS (
  SELECT trip_id,
         CASE WHEN regexp_matches(a, '^([0-9]+):([0-5][0-9]):([0-5][0-9])$') THEN
           TRY_CAST(regexp_extract(a, '^([0-9]+):([0-5][0-9]):([0-5][0-9])$', 1) AS BIGINT) * 3600
           + TRY_CAST(regexp_extract(a, '^([0-9]+):([0-5][0-9]):([0-5][0-9])$', 2) AS BIGINT) * 60
           + TRY_CAST(regexp_extract(a, '^([0-9]+):([0-5][0-9]):([0-5][0-9])$', 3) AS BIGINT)
         END AS arrival_s,
         CASE WHEN regexp_matches(d, '^([0-9]+):([0-5][0-9]):([0-5][0-9])$') THEN
           TRY_CAST(regexp_extract(d, '^([0-9]+):([0-5][0-9]):([0-5][0-9])$', 1) AS BIGINT) * 3600
           + TRY_CAST(regexp_extract(d, '^([0-9]+):([0-5][0-9]):([0-5][0-9])$', 2) AS BIGINT) * 60
           + TRY_CAST(regexp_extract(d, '^([0-9]+):([0-5][0-9]):([0-5][0-9])$', 3) AS BIGINT)
         END AS departure_s
  FROM st
), spans AS (
  SELECT trip_id, least(min(arrival_s), min(departure_s)) AS s,
         greatest(max(arrival_s), max(departure_s)) AS e
  FROM secs GROUP BY trip_id
), days AS (
  SELECT service_id, 'monday' AS day_of_week FROM calendar WHERE monday = 1
  UNION ALL SELECT service_id, 'tuesday' FROM calendar WHERE tuesday = 1
  UNION ALL SELECT service_id, 'wednesday' FROM calendar WHERE wednesday = 1
  UNION ALL SELECT service_id, 'thursday' FROM calendar WHERE thursday = 1
  UNION ALL SELECT service_id, 'friday' FROM calendar WHERE friday = 1
  UNION ALL SELECT service_id, 'saturday' FROM calendar WHERE saturday = 1
  UNION ALL SELECT service_id, 'sunday' FROM calendar WHERE sunday = 1
), runs AS (
  SELECT DISTINCT t.route_id, d.day_of_week, t.trip_id, p.s, p.e
  FROM trips t JOIN days d ON t.service_id = d.service_id JOIN spans p ON t.trip_id = p.trip_id
  WHERE t.route_id IS NOT NULL AND p.s < p.e
), busy AS (
  SELECT a.route_id, a.day_of_week, a.s, count(DISTINCT b.trip_id) AS n
  FROM runs a JOIN runs b ON a.route_id = b.route_id AND a.day_of_week = b.day_of_week
                         AND b.s <= a.s AND a.s < b.e
  GROUP BY ALL
), peak AS (
  SELECT * FROM busy
  QUALIFY row_number() OVER (PARTITION BY route_id, day_of_week ORDER BY n DESC, s) = 1
)
SELECT r.route_id, r.day_of_week, count(*) AS trips, any_value(k.n) AS peak_vehicles,
       any_value(k.s) AS peak_from_s, sum(r.e - r.s) / 3600.0 AS service_hours
FROM runs r JOIN peak k ON r.route_id = k.route_id AND r.day_of_week = k.day_of_week
GROUP BY r.route_id, r.day_of_week
