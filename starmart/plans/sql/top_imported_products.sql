SELECT CAST(row_number() OVER (ORDER BY v DESC NULLS LAST, heading_code) AS INTEGER) AS rank,
       heading_code, heading_label, v AS fob_value
FROM (SELECT p.heading_code, p.heading_label, CAST(sum(f.fob_value) AS BIGINT) AS v
      FROM fact_import f JOIN dim_product p ON f.heading_code = p.heading_code
      WHERE f.municipality_code IN (SELECT municipality_code FROM place_codes)
      GROUP BY p.heading_code, p.heading_label)
ORDER BY rank
LIMIT 10
