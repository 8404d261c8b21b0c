WITH items AS (
    SELECT p.stn_id, unnest(from_json(p.items_json, '["JSON"]')) AS item
    FROM (SELECT stn_id, CASE WHEN json_valid(body) THEN json_extract(body, '$.response.body.items.item') END AS items_json
          FROM weather_pages WHERE status_code = 200) p
    WHERE json_type(p.items_json) = 'ARRAY'
), kv AS (SELECT stn_id, item, unnest(json_keys(item)) AS key_name FROM items)
SELECT key_name, count(*) AS items,
       count(*) FILTER (WHERE json_extract_string(item, '$."' || key_name || '"') = '') AS empty_values,
       count(DISTINCT stn_id) AS stations
FROM kv GROUP BY key_name
