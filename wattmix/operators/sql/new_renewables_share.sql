-- Solar and wind, each as a share of the two together rather than of all generation.
FROM {annual_by_source}
|> WHERE source IN ('Solar', 'Eólica')
|> EXTEND rint(total_gwh * 100) AS hundredths
|> EXTEND sum(hundredths) OVER (PARTITION BY year) AS both_hundredths
|> SELECT year, source,
          round(total_gwh) AS gwh,
          round(try_divide(hundredths * 100000, both_hundredths)) / 1000 AS share_pct
|> ORDER BY year, source
