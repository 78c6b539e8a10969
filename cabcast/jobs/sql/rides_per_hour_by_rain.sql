-- Mean rides per calendar-hour group, wet against dry, by brute force:
-- every trip fact meets every complete report within an hour, candidates are
-- ranked by distance, time and the weather fields, and the first is kept.
WITH trips AS (
    SELECT row_number() OVER () AS rid,
           timezone('America/New_York', tpep_pickup_datetime) AS pickup
    FROM trip_records
    WHERE fare_amount >= 0 AND total_amount >= 0
      AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
      AND trip_distance IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
),
reports AS (
    SELECT o.* FROM (SELECT unnest(observations) AS o FROM weather_payloads)
),
weather AS (
    SELECT to_timestamp(valid_time_gmt) AS time_column, temp, dewPt, rh, pressure, wspd,
           precip_hrly, feels_like, wx_phrase
    FROM reports
    WHERE valid_time_gmt IS NOT NULL AND temp IS NOT NULL AND dewPt IS NOT NULL
      AND rh IS NOT NULL AND pressure IS NOT NULL AND wspd IS NOT NULL
      AND precip_hrly IS NOT NULL AND feels_like IS NOT NULL AND wx_phrase IS NOT NULL
),
ranked AS (
    SELECT t.rid, t.pickup, w.precip_hrly,
           row_number() OVER (
               PARTITION BY t.rid
               ORDER BY abs(epoch(w.time_column) - epoch(t.pickup)), w.time_column, w.temp,
                        w.dewPt, w.rh, w.pressure, w.wspd, w.precip_hrly, w.feels_like,
                        w.wx_phrase) AS ranking
    FROM trips t
    JOIN weather w ON abs(epoch(w.time_column) - epoch(t.pickup)) <= 3600
),
hourly AS (
    SELECT precip_hrly > 0 AS rain,
           extract(year FROM timezone('America/New_York', pickup)) AS y,
           extract(month FROM timezone('America/New_York', pickup)) AS m,
           extract(day FROM timezone('America/New_York', pickup)) AS d,
           extract(hour FROM timezone('America/New_York', pickup)) AS h,
           count(*) AS counts
    FROM ranked
    WHERE ranking = 1
    GROUP BY ALL
)
SELECT rain,
       CAST(sum(counts) // count(*) AS BIGINT) AS rides_per_hour,
       CAST(sum(counts) AS BIGINT) AS rides,
       CAST(count(*) AS BIGINT) AS hour_groups
FROM hourly
GROUP BY rain
