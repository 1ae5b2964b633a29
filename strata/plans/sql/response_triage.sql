SELECT 'worldbank' AS feed, response_id AS id, status,
       CASE WHEN status <> 200 THEN 'bad_status'
            WHEN NOT coalesce(json_valid(body), false) THEN 'bad_body'
            WHEN json_type(body) <> 'ARRAY' OR json_array_length(body) < 2
                 OR json_type(json_extract(body, '$[1]')) = 'NULL' THEN 'no_items'
            ELSE 'ok' END AS outcome
FROM indicator_pages
UNION ALL
SELECT 'weather', call_id, status,
       CASE WHEN status <> 200 THEN 'bad_status'
            WHEN NOT coalesce(json_valid(body), false) THEN 'bad_body'
            WHEN json_extract(body, '$.current') IS NULL THEN 'no_current'
            ELSE 'ok' END
FROM weather_calls
