-- Per trip: sum of departure minus arrival over visits with both times.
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
)
SELECT trip_id, sum(departure_s - arrival_s)::DOUBLE AS scheduled_total_idle_seconds
FROM secs WHERE trip_id IS NOT NULL
GROUP BY trip_id
