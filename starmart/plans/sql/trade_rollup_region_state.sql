SELECT CAST(CASE grouping(m.region_name, m.state_code, m.municipality_code)
            WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS grouping_level,
       m.region_name, m.state_code, m.municipality_code, CAST(sum(f.fob_value) AS BIGINT) AS fob_value
FROM fact_export f JOIN dim_municipality m ON f.municipality_code = m.municipality_code
WHERE f.year = 2021
GROUP BY ROLLUP (m.region_name, m.state_code, m.municipality_code)
