-- Long statistics rows: each cell of each data line under its header period.
stat_heads AS (
    SELECT fetch_id, list_transform(string_split(line, chr(9))[2:], lambda p: trim(p, ' ' || chr(9) || chr(10) || chr(13))) AS periods
    FROM stat_lines WHERE line_no = 1
),
stat_cells AS (
    SELECT l.fetch_id, l.fetched_at, l.dataset, l.line_no, h.periods,
           string_split(l.line, chr(9))[1] AS keys,
           unnest(string_split(l.line, chr(9))[2:]) AS cell,
           generate_subscripts(string_split(l.line, chr(9))[2:], 1) AS pos
    FROM stat_lines l JOIN stat_heads h ON h.fetch_id = l.fetch_id
    WHERE l.line_no > 1
),
stat_rows AS (
    SELECT fetch_id, fetched_at, dataset, keys, string_split(keys, ',')[-1] AS geo, periods[pos] AS time,
           CASE WHEN regexp_matches(trim(cell, ' ' || chr(9)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(regexp_extract(trim(cell, ' ' || chr(9)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)', 0) AS DOUBLE)
           END AS value,
           CASE WHEN trim(cell, ' ' || chr(9)) = ':' THEN NULL
                WHEN regexp_matches(trim(cell, ' ' || chr(9)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN nullif(trim(regexp_replace(trim(cell, ' ' || chr(9)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)', ''), ' ' || chr(9)), '')
                ELSE trim(cell, ' ' || chr(9)) END AS flag,
           line_no
    FROM stat_cells WHERE pos <= len(periods)
)
