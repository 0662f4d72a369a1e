SELECT CAST(f.year AS INTEGER) AS year, CAST(sum(f.fob_value) AS BIGINT) AS fob_value
FROM fact_import f JOIN dim_product p ON f.heading_code = p.heading_code
WHERE f.year IS NOT NULL AND f.municipality_code IN (SELECT municipality_code FROM place_codes)
  AND p.heading_code = (SELECT t.heading_code
                        FROM fact_import t JOIN dim_product q ON t.heading_code = q.heading_code
                        WHERE t.municipality_code IN (SELECT municipality_code FROM place_codes)
                        GROUP BY t.heading_code
                        ORDER BY sum(t.fob_value) DESC NULLS LAST, t.heading_code
                        LIMIT 1)
GROUP BY f.year
ORDER BY year
