SELECT flow, co_ano, co_mes, sh4, co_pais, sg_uf_mun, co_mun, kg_liquido, vl_fob, published_at, count(*) AS copies
FROM trade_lines
GROUP BY ALL
HAVING count(*) >= 2
