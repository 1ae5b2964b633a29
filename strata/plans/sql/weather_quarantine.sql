SELECT call_id, city, requested_at, status,
       CASE WHEN status <> 200 THEN 'bad_status' ELSE 'bad_body' END AS reason
FROM weather_calls
WHERE status <> 200 OR NOT coalesce(json_valid(body), false)
