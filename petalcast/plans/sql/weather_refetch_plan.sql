WITH r AS (
    SELECT *, CASE WHEN status_code = 200 AND json_valid(body)
                    AND json_type(json_extract(body, '$.response.body.items.item')) = 'ARRAY'
                   THEN json_array_length(json_extract(body, '$.response.body.items.item')) END AS n_items
    FROM weather_pages
), g AS (
    SELECT stn_id, start_dt, end_dt, count(*) AS attempts, max(n_items) AS max_items,
           arg_max(status_code, (fetched_at, response_id)) AS last_status
    FROM r GROUP BY 1, 2, 3
)
SELECT stn_id, start_dt, end_dt,
       (strptime(end_dt, '%Y%m%d')::DATE - strptime(start_dt, '%Y%m%d')::DATE + 1)::INTEGER AS num_of_rows,
       attempts, last_status::INTEGER AS last_status
FROM g WHERE coalesce(max_items, 0) = 0
