-- The ten analysis columns, renamed by position, values untouched.
SELECT tpep_pickup_datetime AS pickup_timestamp, tpep_dropoff_datetime AS dropoff_timestamp,
       passenger_count, trip_distance, PULocationID AS pickup_location_id,
       DOLocationID AS drop_off_location_id, RatecodeID AS rate_code, payment_type,
       fare_amount, total_amount AS paid_amount
FROM trip_records
