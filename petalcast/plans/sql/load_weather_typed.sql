-- uses: weather_history
SELECT stn_id,
       TRY_STRPTIME(json_extract_string(item, '$.tm'), '%Y-%m-%d')::DATE AS tm,
       json_extract_string(item, '$.stnNm') AS stnNm,
       TRY_CAST(json_extract_string(item, '$.avgTa') AS DOUBLE) AS avgTa,
       TRY_CAST(json_extract_string(item, '$.minTa') AS DOUBLE) AS minTa,
       json_extract_string(item, '$.minTaHrmt') AS minTaHrmt,
       TRY_CAST(json_extract_string(item, '$.maxTa') AS DOUBLE) AS maxTa,
       json_extract_string(item, '$.maxTaHrmt') AS maxTaHrmt,
       TRY_CAST(json_extract_string(item, '$.sumRn') AS DOUBLE) AS sumRn,
       TRY_CAST(json_extract_string(item, '$.avgWs') AS DOUBLE) AS avgWs,
       TRY_CAST(json_extract_string(item, '$.avgRhm') AS DOUBLE) AS avgRhm,
       TRY_CAST(json_extract_string(item, '$.avgPa') AS DOUBLE) AS avgPa,
       TRY_CAST(json_extract_string(item, '$.sumSsHr') AS DOUBLE) AS sumSsHr,
       TRY_CAST(json_extract_string(item, '$.avgTca') AS DOUBLE) AS avgTca,
       TRY_CAST(json_extract_string(item, '$.avgTs') AS DOUBLE) AS avgTs,
       TRY_CAST(json_extract_string(item, '$.ddMes') AS DOUBLE) AS ddMes,
       json_extract_string(item, '$.iscs') AS iscs
FROM weather_ranked WHERE rn = 1
