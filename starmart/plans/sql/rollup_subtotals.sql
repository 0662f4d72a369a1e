SELECT CAST(CASE grouping(f.year, p.section_code, p.section_label) WHEN 0 THEN 0 WHEN 3 THEN 1 ELSE 2 END AS INTEGER)
           AS grouping_level,
       CAST(f.year AS INTEGER) AS year, p.section_code, p.section_label, CAST(sum(f.fob_value) AS BIGINT) AS fob_value
FROM fact_export f JOIN dim_product p ON f.heading_code = p.heading_code
WHERE f.year IS NOT NULL AND f.municipality_code IN (SELECT municipality_code FROM place_codes)
GROUP BY GROUPING SETS ((f.year, p.section_code, p.section_label), (f.year), ())
