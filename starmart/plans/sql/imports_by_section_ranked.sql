SELECT p.section_code, p.section_label, CAST(sum(f.fob_value) AS BIGINT) AS fob_value
FROM fact_import f JOIN dim_product p ON f.heading_code = p.heading_code
WHERE f.municipality_code IN (SELECT municipality_code FROM place_codes)
GROUP BY p.section_code, p.section_label
ORDER BY fob_value DESC NULLS LAST, p.section_code
