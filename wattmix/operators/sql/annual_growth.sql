-- Each source's growth against its previous year with data, which after a gap lies further back.
FROM {annual_by_source}
|> EXTEND rint(total_gwh * 100) AS hundredths
|> EXTEND lag(hundredths) OVER (PARTITION BY source ORDER BY year) AS earlier
|> WHERE earlier IS NOT NULL
|> SELECT year, source,
          round(total_gwh) AS gwh,
          round(earlier / 100) AS prev_gwh,
          round(try_divide((hundredths - earlier) * 1000, earlier)) / 10 AS yoy_pct
|> ORDER BY year, yoy_pct DESC NULLS LAST, source
