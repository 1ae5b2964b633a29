SELECT r.run_id, r.run_started_at, g.country_code, g.indicator
FROM (SELECT run_id, min(fetched_at) AS run_started_at FROM indicator_pages GROUP BY run_id) r
CROSS JOIN (SELECT * FROM unnest(['CZ', 'AT', 'DE', 'PL', 'SK', 'HU', 'FR', 'ES', 'IT', 'NL', 'BE', 'DK', 'SE', 'FI',
                                  'PT', 'IE', 'RO', 'BG', 'HR', 'SI', 'LT', 'LV', 'EE']) AS c(country_code),
                 unnest(['NY.GDP.MKTP.CD', 'NY.GDP.MKTP.KD.ZG', 'FP.CPI.TOTL.ZG', 'SL.UEM.TOTL.ZS',
                         'SP.POP.TOTL']) AS i(indicator)) g
WHERE NOT EXISTS (SELECT 1 FROM indicator_pages p WHERE p.run_id = r.run_id AND p.status = 200
                  AND p.country_code = g.country_code AND p.indicator = g.indicator)
