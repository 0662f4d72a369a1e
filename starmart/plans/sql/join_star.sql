SELECT CAST(f.year AS INTEGER) AS year, CAST(f.month AS INTEGER) AS month,
       CAST(ceil(f.month / 4.0) AS INTEGER) || ' trimestre ' AS quarter,
       m.municipality_code, m.state_code, p.heading_code, p.section_code, c.country_code, c.country_name,
       f.net_kg, f.fob_value
FROM fact_import f
JOIN dim_product p ON f.heading_code = p.heading_code
JOIN dim_country c ON f.country_code = c.country_code
JOIN dim_municipality m ON f.municipality_code = m.municipality_code
WHERE f.year IS NOT NULL AND f.municipality_code IN (SELECT municipality_code FROM place_codes)
