-- The zone lookup as text, as it reads back from the landed CSV.
SELECT CAST(location_id AS VARCHAR) AS location_id, borough, zone, service_zone FROM zone_lookup
