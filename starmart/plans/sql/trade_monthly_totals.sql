SELECT flow, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, count(*) AS lines,
       CAST(sum(net_kg) AS BIGINT) AS net_kg, CAST(sum(fob_value) AS BIGINT) AS fob_value
FROM trade_resolved
WHERE year IS NOT NULL
GROUP BY flow, year, month
ORDER BY flow, year, month
