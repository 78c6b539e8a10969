-- Every fetched version of each report, and the one that stays.
WITH versions AS (
    SELECT DISTINCT to_timestamp(o.valid_time_gmt) AS time_column, fetched_at, o.temp AS temperature, o.dewPt AS dewpoint_temperature, o.rh AS relative_humidity, o.pressure,
           o.wspd AS windspeed, o.precip_hrly AS precipitation, o.feels_like, o.wx_phrase AS classification
    FROM weather_payloads p, unnest(p.observations) AS u(o) WHERE o.valid_time_gmt IS NOT NULL
),
counted AS (
    SELECT *, count(DISTINCT row(temperature, dewpoint_temperature, relative_humidity, pressure, windspeed, precipitation, feels_like, classification)) OVER (PARTITION BY time_column) AS readings,
           temperature IS NOT NULL AND dewpoint_temperature IS NOT NULL AND relative_humidity IS NOT NULL AND pressure IS NOT NULL AND windspeed IS NOT NULL AND precipitation IS NOT NULL AND feels_like IS NOT NULL AND classification IS NOT NULL AS complete
    FROM versions
)
SELECT time_column, fetched_at, temperature, dewpoint_temperature, relative_humidity, pressure, windspeed, precipitation, feels_like, classification,
       complete AND row_number() OVER (PARTITION BY time_column, complete ORDER BY fetched_at DESC, temperature, dewpoint_temperature, relative_humidity, pressure, windspeed, precipitation, feels_like, classification) = 1 AS kept, readings
FROM counted
