SELECT t.flow, CAST(t.year AS INTEGER) AS year, t.total_fob, p.top_fob,
       CASE WHEN t.total_fob <> 0 THEN CAST(p.top_fob AS DOUBLE) / CAST(t.total_fob AS DOUBLE) END AS top_share,
       t.municipalities
FROM (SELECT flow, year, CAST(sum(v) AS BIGINT) AS total_fob, count(*) AS municipalities
      FROM (SELECT flow, year, municipality_code, sum(fob_value) AS v FROM trade_resolved
            WHERE municipality_code IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2, 3)
      GROUP BY flow, year) t
JOIN (SELECT flow, year, CAST(sum(v) AS BIGINT) AS top_fob
      FROM (SELECT flow, year, v,
                   row_number() OVER (PARTITION BY flow, year ORDER BY v DESC NULLS LAST, municipality_code) AS rn
            FROM (SELECT flow, year, municipality_code, sum(fob_value) AS v FROM trade_resolved
                  WHERE municipality_code IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2, 3))
      WHERE rn <= 3
      GROUP BY flow, year) p
  ON t.flow = p.flow AND t.year = p.year
