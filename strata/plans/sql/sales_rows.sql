-- Loaded and quarantined lines of every taken sales file, parsed by the file's own header.
taken AS (
    SELECT drop_id, file_name, dropped_at
    FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY dropped_at, drop_id) AS rn
          FROM drop_files WHERE suffix(file_name, '.csv'))
    WHERE rn = 1
),
heads AS (
    SELECT t.drop_id, t.file_name, t.dropped_at,
           CASE WHEN l.line IS NULL THEN []::VARCHAR[]
                ELSE list_transform(string_split(regexp_replace(l.line, '^' || chr(65279), ''), ','),
                                    lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) END AS header,
           l.line IS NOT NULL AS has_lines
    FROM taken t LEFT JOIN drop_lines l ON l.drop_id = t.drop_id AND l.line_no = 1
),
checked AS (
    SELECT *, list_filter(['sale_date', 'country_code', 'city', 'product_category', 'product_name',
                           'quantity', 'unit_price', 'currency'], lambda x: NOT list_contains(header, x)) AS missing
    FROM heads
),
tokens AS (
    SELECT l.drop_id, l.line_no, l.line, c.file_name, c.header,
           list_transform(
               list_transform(regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                              lambda t: CASE WHEN length(t) >= 2 AND starts_with(t, '"') AND suffix(t, '"')
                                        THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END),
               lambda v: nullif(v, '')) AS vals
    FROM drop_lines l JOIN checked c ON c.drop_id = l.drop_id AND len(c.missing) = 0 AND c.has_lines
    WHERE l.line_no > 1
),
fields AS (
    SELECT drop_id, line_no, line, file_name, len(vals) <> len(header) AS bad_count,
           vals[coalesce(list_position(header, 'sale_date'), 0)] AS sd,
           vals[coalesce(list_position(header, 'country_code'), 0)] AS country_code,
           vals[coalesce(list_position(header, 'city'), 0)] AS city,
           vals[coalesce(list_position(header, 'product_category'), 0)] AS product_category,
           vals[coalesce(list_position(header, 'product_name'), 0)] AS product_name,
           vals[coalesce(list_position(header, 'quantity'), 0)] AS qty,
           vals[coalesce(list_position(header, 'unit_price'), 0)] AS price,
           vals[coalesce(list_position(header, 'currency'), 0)] AS currency
    FROM tokens
),
parsed AS (
    SELECT *,
           CASE WHEN bad_count THEN 'field_count'
                WHEN sd IS NOT NULL AND NOT (regexp_full_match(sd, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                             AND try_strptime(sd, '%Y-%m-%d') IS NOT NULL) THEN 'bad_date'
                WHEN qty IS NOT NULL AND (NOT regexp_full_match(qty, '[+-]?[0-9]+')
                                          OR TRY_CAST(qty AS INTEGER) IS NULL) THEN 'bad_quantity'
                WHEN price IS NOT NULL AND NOT regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                     THEN 'bad_price'
           END AS reason
    FROM fields
),
sales AS (
    SELECT TRY_CAST(sd AS DATE) AS sale_date, country_code, city, product_category, product_name,
           TRY_CAST(qty AS INTEGER) AS quantity, TRY_CAST(price AS DOUBLE) AS unit_price, currency,
           file_name AS _filename, drop_id, line_no
    FROM parsed WHERE reason IS NULL
),
silver AS (
    SELECT sale_date, country_code, city, coalesce(product_category, 'Unknown') AS product_category,
           product_name, quantity, unit_price, currency,
           quantity::DOUBLE * unit_price * (CASE currency WHEN 'EUR' THEN 1.0 WHEN 'CZK' THEN 0.04
                WHEN 'PLN' THEN 0.23 WHEN 'HUF' THEN 0.0026 ELSE 0.0 END)::DOUBLE AS revenue_eur,
           quantity::DOUBLE * unit_price AS revenue_local, _filename
    FROM sales WHERE quantity > 0 AND unit_price > 0
)
