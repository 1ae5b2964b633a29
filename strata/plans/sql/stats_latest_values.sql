SELECT dataset, keys, time, arg_max(geo, (fetched_at, fetch_id, -line_no)) AS geo,
       arg_max(value, (fetched_at, fetch_id, -line_no)) AS value,
       arg_max(flag, (fetched_at, fetch_id, -line_no)) AS flag, max(fetched_at) AS fetched_at
FROM stat_rows GROUP BY dataset, keys, time
