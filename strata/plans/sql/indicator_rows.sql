-- Indicator rows decoded from the responses of runs in which every response is a 200 with a JSON body.
runs AS (
    SELECT run_id, bool_and(status = 200 AND coalesce(json_valid(body), false)) AS run_ok
    FROM indicator_pages GROUP BY run_id
),
items AS (
    SELECT p.response_id, p.run_id, p.country_code, p.indicator, p.page, p.fetched_at,
           unnest(coalesce(json_extract(p.body, '$[1][*]'), [])) AS item
    FROM indicator_pages p JOIN runs r ON r.run_id = p.run_id AND r.run_ok
    WHERE json_type(json_extract(p.body, '$[1]')) = 'ARRAY'
),
ind AS (
    SELECT country_code, TRY_CAST(json_extract_string(item, '$.date') AS INTEGER) AS year, indicator,
           CASE indicator WHEN 'NY.GDP.MKTP.CD' THEN 'gdp_usd' WHEN 'NY.GDP.MKTP.KD.ZG' THEN 'gdp_growth_pct'
                WHEN 'FP.CPI.TOTL.ZG' THEN 'inflation_pct' WHEN 'SL.UEM.TOTL.ZS' THEN 'unemployment_pct'
                WHEN 'SP.POP.TOTL' THEN 'population' END AS indicator_name,
           TRY_CAST(json_extract_string(item, '$.value') AS DOUBLE) AS value,
           fetched_at, response_id, run_id, page
    FROM items
    WHERE TRY_CAST(json_extract_string(item, '$.value') AS DOUBLE) IS NOT NULL
),
latest AS (
    SELECT * FROM ind WHERE response_id IN (
        SELECT arg_max(response_id, (fetched_at, response_id)) FROM ind GROUP BY country_code, indicator, page)
),
econ AS (
    SELECT country_code, year,
           max(value) FILTER (WHERE indicator_name = 'gdp_usd') AS gdp_usd,
           max(value) FILTER (WHERE indicator_name = 'gdp_growth_pct') AS gdp_growth_pct,
           max(value) FILTER (WHERE indicator_name = 'inflation_pct') AS inflation_pct,
           max(value) FILTER (WHERE indicator_name = 'unemployment_pct') AS unemployment_pct,
           max(value) FILTER (WHERE indicator_name = 'population') AS population
    FROM latest GROUP BY country_code, year
),
cost AS (
    SELECT country_code, year,
           CASE WHEN population = 0 THEN NULL ELSE gdp_usd / population END AS gdp_per_capita,
           inflation_pct, unemployment_pct
    FROM econ WHERE year >= 2020
)
