-- uses: weather_history
SELECT stn_id,
       json_extract_string(item, '$.stnId') AS stnId,
       json_extract_string(item, '$.stnNm') AS stnNm,
       json_extract_string(item, '$.tm') AS tm,
       json_extract_string(item, '$.avgTa') AS avgTa,
       json_extract_string(item, '$.minTa') AS minTa,
       json_extract_string(item, '$.minTaHrmt') AS minTaHrmt,
       json_extract_string(item, '$.maxTa') AS maxTa,
       json_extract_string(item, '$.maxTaHrmt') AS maxTaHrmt,
       json_extract_string(item, '$.sumRn') AS sumRn,
       json_extract_string(item, '$.avgWs') AS avgWs,
       json_extract_string(item, '$.avgRhm') AS avgRhm,
       json_extract_string(item, '$.avgPa') AS avgPa,
       json_extract_string(item, '$.sumSsHr') AS sumSsHr,
       json_extract_string(item, '$.avgTca') AS avgTca,
       json_extract_string(item, '$.avgTs') AS avgTs,
       json_extract_string(item, '$.ddMes') AS ddMes,
       json_extract_string(item, '$.iscs') AS iscs
FROM weather_ranked WHERE rn = 1
