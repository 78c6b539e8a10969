-- Trips from each pickup borough to each drop-off borough.
WITH boroughs AS (
    SELECT location_id,
           min(lower(upper(regexp_replace(borough, '^\s+|\s+$', '', 'g')))) AS borough
    FROM zone_lookup GROUP BY location_id
)
SELECT pu.borough AS pickup_borough, dof.borough AS dropoff_borough,
       CAST(count(*) AS BIGINT) AS trips
FROM trip_records t
LEFT JOIN boroughs pu ON pu.location_id = t.PULocationID
LEFT JOIN boroughs dof ON dof.location_id = t.DOLocationID
WHERE fare_amount >= 0 AND total_amount >= 0
GROUP BY 1, 2
