SELECT heading_code, CAST(year AS INTEGER) AS year, kg AS net_kg, v AS fob_value,
       CASE WHEN kg <> 0 THEN CAST(v AS DOUBLE) / CAST(kg AS DOUBLE) END AS value_per_kg
FROM (SELECT heading_code, year, CAST(sum(net_kg) AS BIGINT) AS kg, CAST(sum(fob_value) AS BIGINT) AS v
      FROM fact_export
      WHERE heading_code IS NOT NULL AND year IS NOT NULL AND net_kg IS NOT NULL AND fob_value IS NOT NULL
      GROUP BY heading_code, year)
