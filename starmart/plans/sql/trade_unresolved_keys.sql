SELECT flow, key_kind, raw_value, count(*) AS lines, CAST(sum(vl_fob) AS BIGINT) AS fob_value
FROM (SELECT flow, 'product' AS key_kind, sh4 AS raw_value, vl_fob FROM trade_resolved WHERE heading_code IS NULL
      UNION ALL
      SELECT flow, 'country', co_pais, vl_fob FROM trade_resolved WHERE country_code IS NULL
      UNION ALL
      SELECT flow, 'municipality', co_mun, vl_fob FROM trade_resolved WHERE municipality_code IS NULL
      UNION ALL
      SELECT flow, 'calendar', CAST(co_ano AS VARCHAR) || '/' || coalesce(CAST(co_mes AS VARCHAR), ''), vl_fob
      FROM trade_resolved WHERE year IS NULL)
GROUP BY flow, key_kind, raw_value
