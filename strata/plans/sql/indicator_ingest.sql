SELECT country_code, year, indicator, indicator_name, value, fetched_at, response_id FROM ind
