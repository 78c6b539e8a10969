-- Hours in which both stations of a pair report, by which of them was wet.
WITH hours AS (
    SELECT station, o.valid_time_gmt // 3600 AS h, max(o.precip_hrly) > 0 AS wet
    FROM station_payloads p, unnest(p.observations) AS u(o)
    WHERE o.valid_time_gmt IS NOT NULL AND o.temp IS NOT NULL AND o.dewPt IS NOT NULL AND o.rh IS NOT NULL AND o.pressure IS NOT NULL AND o.wspd IS NOT NULL AND o.precip_hrly IS NOT NULL AND o.feels_like IS NOT NULL AND o.wx_phrase IS NOT NULL
    GROUP BY 1, 2
),
pairs AS (
    SELECT a.station AS station_a, b.station AS station_b
    FROM (SELECT DISTINCT station FROM station_payloads) a JOIN (SELECT DISTINCT station FROM station_payloads) b ON a.station < b.station
)
SELECT station_a, station_b, count(b.h) AS hours, count(*) FILTER (a.wet AND b.wet) AS both_wet,
       count(*) FILTER (a.wet AND NOT b.wet) AS only_a_wet, count(*) FILTER (NOT a.wet AND b.wet) AS only_b_wet,
       count(*) FILTER (NOT a.wet AND NOT b.wet) AS both_dry
FROM pairs LEFT JOIN hours a ON a.station = station_a LEFT JOIN hours b ON b.station = station_b AND b.h = a.h
GROUP BY 1, 2
