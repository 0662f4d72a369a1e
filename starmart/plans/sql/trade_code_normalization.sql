SELECT flow, code_kind, raw_value, lpad(raw_value, w, '0') AS padded_value, count(*) AS lines
FROM (SELECT flow, 'product' AS code_kind, sh4 AS raw_value, 4 AS w FROM trade_lines
      UNION ALL SELECT flow, 'country', co_pais, 3 FROM trade_lines
      UNION ALL SELECT flow, 'municipality', co_mun, 7 FROM trade_lines)
WHERE regexp_full_match(raw_value, '[0-9]+') AND length(raw_value) < w
GROUP BY flow, code_kind, raw_value, w
