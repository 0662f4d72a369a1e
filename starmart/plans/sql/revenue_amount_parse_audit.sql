SELECT vl_arrecadacao AS raw_value, count(*) AS lines
FROM revenue_resolved
WHERE vl_arrecadacao IS NOT NULL AND amount IS NULL
GROUP BY vl_arrecadacao
