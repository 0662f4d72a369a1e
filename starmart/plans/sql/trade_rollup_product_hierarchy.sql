SELECT CAST(CASE grouping(p.section_code, p.chapter_code, p.heading_code)
            WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS grouping_level,
       p.section_code, p.chapter_code, p.heading_code, CAST(sum(f.fob_value) AS BIGINT) AS fob_value
FROM fact_import f JOIN dim_product p ON f.heading_code = p.heading_code
WHERE f.year = 2021
GROUP BY ROLLUP (p.section_code, p.chapter_code, p.heading_code)
