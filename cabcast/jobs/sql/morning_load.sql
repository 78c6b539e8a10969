-- New facts of each 7 am run, by the day that they belong to.
WITH trips AS (
    SELECT DISTINCT record_id, delivered_at, CAST(tpep_pickup_datetime AS DATE) AS fact_date
    FROM trip_months WHERE fare_amount >= 0 AND total_amount >= 0 AND trip_distance IS NOT NULL
),
reports AS (
    SELECT o.valid_time_gmt AS t, min(fetched_at) AS fetched_at
    FROM station_payloads p, unnest(p.observations) AS u(o)
    WHERE p.station = 'ST-0042:9:ZZ' AND o.valid_time_gmt IS NOT NULL AND o.temp IS NOT NULL AND o.dewPt IS NOT NULL AND o.rh IS NOT NULL AND o.pressure IS NOT NULL AND o.wspd IS NOT NULL AND o.precip_hrly IS NOT NULL AND o.feels_like IS NOT NULL AND o.wx_phrase IS NOT NULL
    GROUP BY 1
)
SELECT 'taxi_facts' AS table_name, CAST(timezone('America/New_York', delivered_at) AS DATE) + CASE WHEN CAST(timezone('America/New_York', delivered_at) AS TIME) <= TIME '07:00:00' THEN 0 ELSE 1 END AS load_date,
       fact_date, count(*) AS new_rows
FROM trips GROUP BY ALL
UNION ALL
SELECT 'weather_facts', CAST(timezone('America/New_York', fetched_at) AS DATE) + CASE WHEN CAST(timezone('America/New_York', fetched_at) AS TIME) <= TIME '07:00:00' THEN 0 ELSE 1 END,
       CAST(timezone('America/New_York', to_timestamp(t)) AS DATE), count(*)
FROM reports GROUP BY ALL
