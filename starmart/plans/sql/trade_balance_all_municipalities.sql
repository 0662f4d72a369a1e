SELECT e.municipality_code, CAST(e.year AS INTEGER) AS year, e.v AS exported, i.v AS imported, e.v - i.v AS balance
FROM (SELECT municipality_code, year, CAST(sum(fob_value) AS BIGINT) AS v FROM fact_export
      WHERE municipality_code IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2) e
JOIN (SELECT municipality_code, year, CAST(sum(fob_value) AS BIGINT) AS v FROM fact_import
      WHERE municipality_code IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2) i
  ON e.municipality_code = i.municipality_code AND e.year = i.year
