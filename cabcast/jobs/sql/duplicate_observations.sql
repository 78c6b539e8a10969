-- Report times held by several reports: copies, distinct nine-field
-- versions (nulls equal) and distinct (obs_date, fetched_at) payloads.
WITH r AS (SELECT p.obs_date, p.fetched_at, p.station, unnest(p.observations, recursive := true) FROM weather_payloads p)
SELECT valid_time_gmt, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (temp, dewPt, rh, pressure, wspd, precip_hrly, feels_like,
                            wx_phrase)) AS BIGINT) AS versions,
       CAST(count(DISTINCT (obs_date, fetched_at)) AS BIGINT) AS payloads
FROM r
WHERE valid_time_gmt IS NOT NULL
GROUP BY valid_time_gmt
HAVING count(*) > 1
