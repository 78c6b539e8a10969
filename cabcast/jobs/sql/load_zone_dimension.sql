-- The zone lookup by column list, unchanged.
SELECT location_id, borough, zone, service_zone FROM zone_lookup
