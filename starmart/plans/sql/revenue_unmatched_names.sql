SELECT n.raw_name, n.lines,
       EXISTS (SELECT 1 FROM municipalities m
               WHERE m.sg_uf = (SELECT state FROM feed_state)
                 AND lower(trim(nfc_normalize(m.no_mun_min))) = lower(trim(nfc_normalize(n.raw_name)))) AS near_match
FROM (SELECT ds_municipio AS raw_name, count(*) AS lines FROM revenue_lines GROUP BY ds_municipio) n
WHERE n.raw_name NOT IN (SELECT no_mun_min FROM municipalities WHERE sg_uf = (SELECT state FROM feed_state))
