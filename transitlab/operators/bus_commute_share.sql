-- Bus commuters as a percentage of the employed residents of each postcode's area.
WITH c AS (
  SELECT geography, min(travel_bus) AS bus, min(travel_total_16_plus_employed) AS emp
  FROM census_oa GROUP BY geography
), j AS (
  SELECT o.pcds, o.oa21cd, c.bus::BIGINT AS bus, c.emp::BIGINT AS emp
  FROM oa_lookup o LEFT JOIN c ON o.oa21cd = c.geography
)
SELECT pcds, oa21cd,
       CASE WHEN bus IS NOT NULL AND emp IS NOT NULL AND emp <> 0 THEN
         CAST((20000 * bus + emp) // (2 * emp) // 100 AS VARCHAR) || '.'
         || lpad(CAST((20000 * bus + emp) // (2 * emp) % 100 AS VARCHAR), 2, '0') || '%'
       END AS bus_commute_share
FROM j
