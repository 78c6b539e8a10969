-- Spells of rain: maximal runs of wet instants (complete reports, wet when
-- any report at the instant has precipitation) at most 7200 s apart.
WITH r AS (SELECT p.obs_date, p.fetched_at, p.station, unnest(p.observations, recursive := true) FROM weather_payloads p),
inst AS (
    SELECT valid_time_gmt AS t, max(precip_hrly) AS p
    FROM r
    WHERE valid_time_gmt IS NOT NULL AND temp IS NOT NULL AND dewPt IS NOT NULL
      AND rh IS NOT NULL AND pressure IS NOT NULL AND wspd IS NOT NULL
      AND precip_hrly IS NOT NULL AND feels_like IS NOT NULL AND wx_phrase IS NOT NULL
    GROUP BY valid_time_gmt
),
marked AS (
    SELECT t, p, p > 0 AS wet,
           lag(t) OVER (ORDER BY t) AS prev_t, lag(p > 0) OVER (ORDER BY t) AS prev_wet
    FROM inst
),
starts AS (
    SELECT *, sum(CASE WHEN wet AND (prev_t IS NULL OR NOT prev_wet OR t - prev_t > 7200)
                       THEN 1 ELSE 0 END) OVER (ORDER BY t) AS spell
    FROM marked
)
SELECT to_timestamp(min(t)) AS spell_start, to_timestamp(max(t)) AS spell_end,
       CAST(count(*) AS INTEGER) AS reports, max(p) AS max_precip
FROM starts WHERE wet GROUP BY spell
