SELECT municipality_code, CAST(year AS INTEGER) AS year, amount, previous_amount,
       CASE WHEN previous_amount <> 0
            THEN CAST(amount - previous_amount AS DOUBLE) / CAST(previous_amount AS DOUBLE) END AS growth
FROM (SELECT municipality_code, year, amount,
             CASE WHEN lag(year) OVER w = year - 1 THEN lag(amount) OVER w END AS previous_amount
      FROM (SELECT municipality_code, year, CAST(sum(amount) AS DECIMAL(20,2)) AS amount
            FROM fact_revenue GROUP BY municipality_code, year)
      WINDOW w AS (PARTITION BY municipality_code ORDER BY year))
