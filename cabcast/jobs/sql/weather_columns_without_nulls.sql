-- Report fields never null (nor NaN) in any report, with their position.
WITH r AS (SELECT p.obs_date, p.fetched_at, p.station, unnest(p.observations, recursive := true) FROM weather_payloads p),
c AS (
    SELECT count(*) AS n,
           count(obs_id) AS obs_id, count(valid_time_gmt) AS valid_time_gmt, count(temp) AS temp,
           count(dewPt) AS dewPt, count(rh) AS rh,
           count(*) FILTER (WHERE pressure IS NOT NULL AND NOT isnan(pressure)) AS pressure,
           count(wspd) AS wspd,
           count(*) FILTER (WHERE precip_hrly IS NOT NULL AND NOT isnan(precip_hrly)) AS precip_hrly,
           count(feels_like) AS feels_like, count(wx_phrase) AS wx_phrase, count(wdir) AS wdir,
           count(wdir_cardinal) AS wdir_cardinal, count(gust) AS gust,
           count(*) FILTER (WHERE vis IS NOT NULL AND NOT isnan(vis)) AS vis,
           count(clds) AS clds, count(uv_desc) AS uv_desc, count(obs_name) AS obs_name
    FROM r
),
long AS (
    SELECT n, unnest([
        {'column_name': 'obs_id', 'position': 1, 'k': obs_id},
        {'column_name': 'valid_time_gmt', 'position': 2, 'k': valid_time_gmt},
        {'column_name': 'temp', 'position': 3, 'k': temp},
        {'column_name': 'dewPt', 'position': 4, 'k': dewPt},
        {'column_name': 'rh', 'position': 5, 'k': rh},
        {'column_name': 'pressure', 'position': 6, 'k': pressure},
        {'column_name': 'wspd', 'position': 7, 'k': wspd},
        {'column_name': 'precip_hrly', 'position': 8, 'k': precip_hrly},
        {'column_name': 'feels_like', 'position': 9, 'k': feels_like},
        {'column_name': 'wx_phrase', 'position': 10, 'k': wx_phrase},
        {'column_name': 'wdir', 'position': 11, 'k': wdir},
        {'column_name': 'wdir_cardinal', 'position': 12, 'k': wdir_cardinal},
        {'column_name': 'gust', 'position': 13, 'k': gust},
        {'column_name': 'vis', 'position': 14, 'k': vis},
        {'column_name': 'clds', 'position': 15, 'k': clds},
        {'column_name': 'uv_desc', 'position': 16, 'k': uv_desc},
        {'column_name': 'obs_name', 'position': 17, 'k': obs_name}
    ], recursive := true)
    FROM c
)
SELECT column_name, CAST(position AS INTEGER) AS position FROM long WHERE k = n
