SELECT origin_code, origin_label,
       CAST(sum(amount) FILTER (WHERE month = 1) AS DECIMAL(20,2)) AS m01,
       CAST(sum(amount) FILTER (WHERE month = 2) AS DECIMAL(20,2)) AS m02,
       CAST(sum(amount) FILTER (WHERE month = 3) AS DECIMAL(20,2)) AS m03,
       CAST(sum(amount) FILTER (WHERE month = 4) AS DECIMAL(20,2)) AS m04,
       CAST(sum(amount) FILTER (WHERE month = 5) AS DECIMAL(20,2)) AS m05,
       CAST(sum(amount) FILTER (WHERE month = 6) AS DECIMAL(20,2)) AS m06,
       CAST(sum(amount) FILTER (WHERE month = 7) AS DECIMAL(20,2)) AS m07,
       CAST(sum(amount) FILTER (WHERE month = 8) AS DECIMAL(20,2)) AS m08,
       CAST(sum(amount) FILTER (WHERE month = 9) AS DECIMAL(20,2)) AS m09,
       CAST(sum(amount) FILTER (WHERE month = 10) AS DECIMAL(20,2)) AS m10,
       CAST(sum(amount) FILTER (WHERE month = 11) AS DECIMAL(20,2)) AS m11,
       CAST(sum(amount) FILTER (WHERE month = 12) AS DECIMAL(20,2)) AS m12
FROM fact_revenue
WHERE year = 2021 AND municipality_code IN (SELECT municipality_code FROM place_codes)
GROUP BY origin_code, origin_label
