-- Residents, employed people and bus commuters per listed output area.
SELECT geography AS oa21cd,
       CAST(min(total) AS INTEGER) AS oa21pop,
       CAST(min(travel_total_16_plus_employed) AS INTEGER) AS employed_total,
       CAST(min(travel_bus) AS INTEGER) AS bus_commute_total
FROM census_oa
WHERE geography IN (SELECT oa21cd FROM oa_lookup WHERE oa21cd IS NOT NULL)
GROUP BY geography
