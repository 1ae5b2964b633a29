SELECT c.city, d.date::DATE AS date
FROM (VALUES ('Prague'), ('Vienna'), ('Berlin'), ('Warsaw'), ('Bratislava'), ('Budapest'), ('Paris'), ('Madrid'),
             ('Rome'), ('Amsterdam'), ('Brussels'), ('Copenhagen'), ('Stockholm'), ('Helsinki'), ('Lisbon'),
             ('Dublin')) AS c(city)
CROSS JOIN generate_series(DATE '2023-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS d(date)
WHERE NOT EXISTS (SELECT 1 FROM readings r WHERE r.city = c.city AND r.temperature_c IS NOT NULL
                  AND CAST(r.timestamp AS DATE) = d.date::DATE)
