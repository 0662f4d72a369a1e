SELECT origin_code, origin_label, CAST(sum(amount) AS DECIMAL(20,2)) AS amount
FROM fact_revenue
WHERE year = 2021 AND municipality_code IN (SELECT municipality_code FROM place_codes)
GROUP BY origin_code, origin_label
