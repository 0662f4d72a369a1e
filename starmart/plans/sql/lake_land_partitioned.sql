SELECT flow, co_ano AS year, co_mes, sh4, co_pais, sg_uf_mun, co_mun, kg_liquido, vl_fob, published_at FROM trade_lines
