SELECT flow, co_ano, co_mes, sh4, co_pais, sg_uf_mun, co_mun, kg_liquido, vl_fob, published_at, reasons
FROM (SELECT t.*,
             list_filter([
                 CASE WHEN t.co_mes IS NULL OR t.co_mes NOT BETWEEN 1 AND 12 THEN 'bad_month' END,
                 CASE WHEN t.kg_liquido IS NULL OR t.vl_fob IS NULL THEN 'null_measure' END,
                 CASE WHEN mu.co_mun_geo IS NOT NULL AND (t.sg_uf_mun IS NULL OR t.sg_uf_mun <> mu.sg_uf)
                      THEN 'state_mismatch' END,
                 CASE WHEN c.co_pais IS NULL THEN 'unknown_country' END,
                 CASE WHEN mu.co_mun_geo IS NULL THEN 'unknown_municipality' END,
                 CASE WHEN p.co_sh4 IS NULL THEN 'unknown_product' END], lambda x: x IS NOT NULL) AS reasons
      FROM trade_lines t
      LEFT JOIN (SELECT DISTINCT co_sh4 FROM products_sh) p ON p.co_sh4 =
          CASE WHEN regexp_full_match(t.sh4, '[0-9]+') AND length(t.sh4) < 4 THEN lpad(t.sh4, 4, '0') ELSE t.sh4 END
      LEFT JOIN countries c ON c.co_pais =
          CASE WHEN regexp_full_match(t.co_pais, '[0-9]+') AND length(t.co_pais) < 3 THEN lpad(t.co_pais, 3, '0')
               ELSE t.co_pais END
      LEFT JOIN municipalities mu ON mu.co_mun_geo =
          CASE WHEN regexp_full_match(t.co_mun, '[0-9]+') AND length(t.co_mun) < 7 THEN lpad(t.co_mun, 7, '0')
               ELSE t.co_mun END)
WHERE len(reasons) > 0
