-- Trip facts without their generated ids.
WITH trips AS (
    SELECT record_id, timezone('America/New_York', tpep_pickup_datetime) AS pickup_timestamp,
           timezone('America/New_York', tpep_dropoff_datetime) AS dropoff_timestamp,
           CAST(CASE WHEN isnan(passenger_count) THEN NULL ELSE round(passenger_count) END AS SMALLINT) AS passenger_count,
           trip_distance, PULocationID AS pickup_location_id, DOLocationID AS drop_off_location_id,
           fare_amount, total_amount AS paid_amount,
           row_number() OVER () AS rid
    FROM trip_records
    WHERE fare_amount >= 0 AND total_amount >= 0
      AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
      AND trip_distance IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
),
weather AS (
    SELECT to_timestamp(o.valid_time_gmt) AS time_column, o.temp AS temperature,
           o.dewPt AS dewpoint_temperature, o.rh AS relative_humidity, o.pressure,
           o.wspd AS windspeed, o.precip_hrly AS precipitation, o.feels_like,
           o.wx_phrase AS classification
    FROM weather_payloads p, unnest(p.observations) AS u(o)
    WHERE o.valid_time_gmt IS NOT NULL AND o.temp IS NOT NULL AND o.dewPt IS NOT NULL
      AND o.rh IS NOT NULL AND o.pressure IS NOT NULL AND o.wspd IS NOT NULL
      AND o.precip_hrly IS NOT NULL AND o.feels_like IS NOT NULL AND o.wx_phrase IS NOT NULL
)
SELECT record_id, pickup_timestamp, dropoff_timestamp, passenger_count, trip_distance,
       pickup_location_id, drop_off_location_id, fare_amount, paid_amount
FROM trips
