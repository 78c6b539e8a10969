-- For each report time the seconds to which it is the nearest, and the trips picked up in them.
WITH weather AS (
    SELECT o.valid_time_gmt AS t, o.temp AS temperature, o.dewPt AS dewpoint_temperature, o.rh AS relative_humidity, o.pressure,
           o.wspd AS windspeed, o.precip_hrly AS precipitation, o.feels_like, o.wx_phrase AS classification
    FROM weather_payloads p, unnest(p.observations) AS u(o)
    WHERE o.valid_time_gmt IS NOT NULL AND o.temp IS NOT NULL AND o.dewPt IS NOT NULL AND o.rh IS NOT NULL AND o.pressure IS NOT NULL AND o.wspd IS NOT NULL AND o.precip_hrly IS NOT NULL AND o.feels_like IS NOT NULL AND o.wx_phrase IS NOT NULL
),
one AS (SELECT *, row_number() OVER (PARTITION BY t ORDER BY temperature, dewpoint_temperature, relative_humidity, pressure, windspeed, precipitation, feels_like, classification) AS k FROM weather),
spans AS (
    SELECT *, greatest(t - 3600, coalesce((lag(t) OVER (ORDER BY t) + t) // 2 + 1, t - 3600)) AS a,
           least(t + 3600, coalesce((lead(t) OVER (ORDER BY t) + t) // 2, t + 3600)) AS b
    FROM one WHERE k = 1
),
trips AS (SELECT epoch(timezone('America/New_York', tpep_pickup_datetime)) AS p FROM trip_records WHERE fare_amount >= 0 AND total_amount >= 0 AND trip_distance IS NOT NULL)
SELECT to_timestamp(t) AS time_column, to_timestamp(a) AS valid_from, to_timestamp(b) AS valid_to, temperature, dewpoint_temperature, relative_humidity, pressure, windspeed, precipitation, feels_like, classification,
       (SELECT count(*) FROM trips WHERE p BETWEEN a AND b) AS trips
FROM spans
