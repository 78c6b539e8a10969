-- Each trip fact with the nearest report of its pickup zone's station, by comparing all within an hour.
WITH trips AS (
    SELECT row_number() OVER () AS n, record_id, CASE WHEN tpep_pickup_datetime >= TIMESTAMP '2021-11-07 01:00:00' AND tpep_pickup_datetime < TIMESTAMP '2021-11-07 02:00:00'
                THEN timezone('UTC', tpep_pickup_datetime + INTERVAL 4 HOUR) ELSE timezone('America/New_York', tpep_pickup_datetime) END AS pickup_timestamp,
           PULocationID AS pickup_location_id, station
    FROM trip_months JOIN zone_stations ON PULocationID = location_id
    WHERE fare_amount >= 0 AND total_amount >= 0 AND trip_distance IS NOT NULL
),
weather AS (
    SELECT station, to_timestamp(o.valid_time_gmt) AS time_column, o.temp AS temperature, o.dewPt AS dewpoint_temperature, o.rh AS relative_humidity, o.pressure,
           o.wspd AS windspeed, o.precip_hrly AS precipitation, o.feels_like, o.wx_phrase AS classification
    FROM station_payloads p, unnest(p.observations) AS u(o)
    WHERE o.valid_time_gmt IS NOT NULL AND o.temp IS NOT NULL AND o.dewPt IS NOT NULL AND o.rh IS NOT NULL AND o.pressure IS NOT NULL AND o.wspd IS NOT NULL AND o.precip_hrly IS NOT NULL AND o.feels_like IS NOT NULL AND o.wx_phrase IS NOT NULL
),
ranked AS (
    SELECT t.*, w.time_column, w.temperature, w.dewpoint_temperature, w.relative_humidity, w.pressure, w.windspeed, w.precipitation, w.feels_like, w.classification,
           row_number() OVER (PARTITION BY t.n ORDER BY abs(epoch(time_column) - epoch(pickup_timestamp)), time_column, w.temperature, w.dewpoint_temperature, w.relative_humidity, w.pressure, w.windspeed, w.precipitation, w.feels_like, w.classification) AS k
    FROM trips t JOIN weather w ON t.station = w.station AND time_column BETWEEN pickup_timestamp - INTERVAL 1 HOUR AND pickup_timestamp + INTERVAL 1 HOUR
)
SELECT record_id, pickup_timestamp, pickup_location_id, station, time_column, temperature, dewpoint_temperature, relative_humidity, pressure, windspeed, precipitation, feels_like, classification
FROM ranked WHERE k = 1
