SELECT fetch_id, fetched_at, dataset, keys, geo, time, value, flag FROM stat_rows
