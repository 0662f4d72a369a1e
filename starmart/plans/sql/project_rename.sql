SELECT co_ano AS year, co_mes AS month, sh4 AS heading_code, co_pais AS country_code, sg_uf_mun AS state_code,
       co_mun AS municipality_code, kg_liquido AS net_kg, vl_fob AS fob_value
FROM trade_imports
