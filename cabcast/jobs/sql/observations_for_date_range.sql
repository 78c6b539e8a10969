-- Reports of the payloads dated 2021-01-01 to 2021-01-31, with the payload's
-- date and fetch time.
SELECT obs_date, fetched_at, valid_time_gmt, temp, dewPt, rh, pressure, wspd, precip_hrly,
       feels_like, wx_phrase
FROM (SELECT p.obs_date, p.fetched_at, p.station, unnest(p.observations, recursive := true) FROM weather_payloads p)
WHERE obs_date BETWEEN DATE '2021-01-01' AND DATE '2021-01-31'
