SELECT c.file_name, c.drop_id,
       CASE WHEN len(c.missing) = 0 AND c.has_lines THEN 'loaded' ELSE 'rejected' END AS status,
       CASE WHEN len(c.missing) = 0 AND c.has_lines THEN NULL
            WHEN NOT c.has_lines THEN 'empty file' ELSE 'missing columns' END AS reason,
       coalesce(p.loaded, 0) AS row_count, coalesce(p.bad, 0) AS quarantined
FROM checked c
LEFT JOIN (SELECT drop_id, count(*) FILTER (WHERE reason IS NULL) AS loaded,
                  count(*) FILTER (WHERE reason IS NOT NULL) AS bad
           FROM parsed GROUP BY drop_id) p ON p.drop_id = c.drop_id
