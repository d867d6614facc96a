-- Each trip once per weekday its service runs; repeated rows repeat.
SELECT t.trip_id, d.day_of_week
FROM trips t JOIN (
  SELECT service_id, 'monday' AS day_of_week FROM calendar WHERE monday = 1
  UNION ALL SELECT service_id, 'tuesday' FROM calendar WHERE tuesday = 1
  UNION ALL SELECT service_id, 'wednesday' FROM calendar WHERE wednesday = 1
  UNION ALL SELECT service_id, 'thursday' FROM calendar WHERE thursday = 1
  UNION ALL SELECT service_id, 'friday' FROM calendar WHERE friday = 1
  UNION ALL SELECT service_id, 'saturday' FROM calendar WHERE saturday = 1
  UNION ALL SELECT service_id, 'sunday' FROM calendar WHERE sunday = 1
) d ON t.service_id = d.service_id
