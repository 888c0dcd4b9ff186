-- Each source's energy and share of its year, largest first.
FROM {annual_by_source}
|> EXTEND rint(total_gwh * 100) AS hundredths
|> EXTEND sum(hundredths) OVER (PARTITION BY year) AS year_hundredths
|> SELECT year, source, source_type, source_group,
          round(total_gwh) AS gwh,
          round(try_divide(hundredths * 10000, year_hundredths)) / 100 AS share_pct
|> ORDER BY year, gwh DESC, source
