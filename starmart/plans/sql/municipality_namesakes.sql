SELECT no_mun AS municipality_name, count(DISTINCT sg_uf) AS state_count,
       list_sort(list_distinct(list(sg_uf))) AS state_codes, count(*) AS municipalities
FROM municipalities
GROUP BY no_mun
HAVING count(DISTINCT sg_uf) >= 2
