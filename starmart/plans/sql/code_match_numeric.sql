SELECT t.sh4 AS raw_value, p.heading_code, count(*) AS lines
FROM trade_imports t
JOIN dim_product p
  ON regexp_full_match(p.heading_code, '[0-9]+')
 AND (CASE WHEN length(p.heading_code) < 4 THEN lpad(p.heading_code, 4, '0') ELSE p.heading_code END)
   = (CASE WHEN length(t.sh4) < 4 THEN lpad(t.sh4, 4, '0') ELSE t.sh4 END)
WHERE regexp_full_match(t.sh4, '[0-9]+')
GROUP BY t.sh4, p.heading_code
