SELECT flow, state_code, rank, country_code, country_name, fob_value
FROM (SELECT flow, state_code,
             CAST(row_number() OVER (PARTITION BY flow, state_code ORDER BY fob_value DESC NULLS LAST, country_code)
                  AS INTEGER) AS rank,
             country_code, country_name, fob_value
      FROM (SELECT f.flow, m.state_code, f.country_code, c.country_name, CAST(sum(f.fob_value) AS BIGINT) AS fob_value
            FROM trade_resolved f
            JOIN dim_municipality m ON f.municipality_code = m.municipality_code
            JOIN dim_country c ON f.country_code = c.country_code
            GROUP BY f.flow, m.state_code, f.country_code, c.country_name))
WHERE rank <= 3
