-- Every complete report, renamed, its epoch as an instant.
SELECT to_timestamp(valid_time_gmt) AS time_column, temp AS temperature,
       dewPt AS dewpoint_temperature, rh AS relative_humidity, pressure, wspd AS windspeed,
       precip_hrly AS precipitation, feels_like, wx_phrase AS classification
FROM (SELECT p.obs_date, p.fetched_at, p.station, unnest(p.observations, recursive := true) FROM weather_payloads p)
WHERE valid_time_gmt IS NOT NULL AND temp IS NOT NULL AND dewPt IS NOT NULL AND rh IS NOT NULL AND pressure IS NOT NULL AND wspd IS NOT NULL AND precip_hrly IS NOT NULL AND feels_like IS NOT NULL AND wx_phrase IS NOT NULL
