-- The outcome of every record of the monthly files.
WITH weather AS (
    SELECT DISTINCT o.valid_time_gmt AS t FROM station_payloads p, unnest(p.observations) AS u(o)
    WHERE p.station = 'ST-0042:9:ZZ' AND o.valid_time_gmt IS NOT NULL AND o.temp IS NOT NULL AND o.dewPt IS NOT NULL AND o.rh IS NOT NULL AND o.pressure IS NOT NULL AND o.wspd IS NOT NULL AND o.precip_hrly IS NOT NULL AND o.feels_like IS NOT NULL AND o.wx_phrase IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY record_id) AS copy_no,
           epoch(CASE WHEN tpep_pickup_datetime >= TIMESTAMP '2021-11-07 01:00:00' AND tpep_pickup_datetime < TIMESTAMP '2021-11-07 02:00:00'
                THEN timezone('UTC', tpep_pickup_datetime + INTERVAL 4 HOUR) ELSE timezone('America/New_York', tpep_pickup_datetime) END) AS p
    FROM trip_months
),
judged AS (
    SELECT file_month, total_amount,
           CASE WHEN copy_no > 1 THEN 'copy'
                WHEN fare_amount IS NULL OR total_amount IS NULL THEN 'missing_amount'
                WHEN fare_amount < 0 OR total_amount < 0 THEN 'negative_amount'
                WHEN trip_distance IS NULL THEN 'missing_required'
                WHEN EXISTS (SELECT 1 FROM weather WHERE t BETWEEN p - 3600 AND p + 3600) THEN 'matched'
                ELSE 'unmatched' END AS outcome
    FROM numbered
)
SELECT file_month, outcome, count(*) AS records, CAST(sum(total_amount) AS DECIMAL(22,2)) AS paid
FROM judged GROUP BY 1, 2
