SELECT f.country_code, c.country_name, CAST(f.year AS INTEGER) AS year, CAST(sum(f.net_kg) AS BIGINT) AS net_kg,
       CAST(sum(f.fob_value) AS BIGINT) AS fob_value, count(*) AS lines
FROM fact_export f JOIN dim_country c ON f.country_code = c.country_code
WHERE f.year IS NOT NULL
GROUP BY f.country_code, c.country_name, f.year
