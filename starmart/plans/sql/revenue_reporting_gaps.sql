, reported AS (SELECT DISTINCT municipality_code, year * 12 + month - 1 AS m FROM fact_revenue),
missing AS (
    SELECT d.municipality_code, d.municipality_name, t.m,
           t.m - row_number() OVER (PARTITION BY d.municipality_code ORDER BY t.m) AS run
    FROM (SELECT unnest(range(min(m), max(m) + 1)) AS m FROM reported) t
    CROSS JOIN (SELECT * FROM dim_municipality WHERE state_code = (SELECT state FROM feed_state)) d
    WHERE NOT EXISTS (SELECT 1 FROM reported r WHERE r.municipality_code = d.municipality_code AND r.m = t.m)
)
SELECT municipality_code, municipality_name, make_date(min(m) // 12, min(m) % 12 + 1, 1) AS first_month,
       make_date(max(m) // 12, max(m) % 12 + 1, 1) AS last_month, CAST(count(*) AS INTEGER) AS months
FROM missing
GROUP BY municipality_code, municipality_name, run
