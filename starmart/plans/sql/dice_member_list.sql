SELECT CAST(f.year AS INTEGER) AS year, p.section_code, p.section_label, CAST(sum(f.net_kg) AS BIGINT) AS net_kg
FROM fact_export f JOIN dim_product p ON f.heading_code = p.heading_code
WHERE f.year IS NOT NULL AND f.municipality_code IN (SELECT municipality_code FROM place_codes)
  AND p.section_code IN ('I', 'II', 'XVI')
GROUP BY f.year, p.section_code, p.section_label
ORDER BY year, p.section_code
