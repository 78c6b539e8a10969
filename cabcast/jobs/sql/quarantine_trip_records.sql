-- Every rule each distinct record breaks.
WITH r AS (SELECT DISTINCT ON (record_id) * FROM trip_records),
ids AS (SELECT DISTINCT location_id FROM zone_lookup)
SELECT record_id, 'missing_amount' AS reason FROM r
WHERE fare_amount IS NULL OR total_amount IS NULL
UNION ALL
SELECT record_id, 'negative_amount' FROM r WHERE fare_amount < 0 OR total_amount < 0
UNION ALL
SELECT record_id, 'missing_required' FROM r
WHERE tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL OR trip_distance IS NULL
   OR PULocationID IS NULL OR DOLocationID IS NULL
UNION ALL
SELECT record_id, 'unknown_zone' FROM r
WHERE PULocationID NOT IN (SELECT location_id FROM ids)
   OR DOLocationID NOT IN (SELECT location_id FROM ids)
UNION ALL
SELECT record_id, 'outside_period' FROM r
WHERE tpep_pickup_datetime < TIMESTAMP '2021-01-01' OR tpep_pickup_datetime >= TIMESTAMP '2021-02-01'
