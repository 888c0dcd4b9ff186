-- Solar plus wind as a percentage of hydro. The ratio is that of the rounded figures shown.
FROM {annual_by_source}
|> EXTEND rint(total_gwh * 100) AS hundredths
|> AGGREGATE sum(hundredths) FILTER (WHERE source = 'Hidráulica') AS hydro,
             sum(hundredths) FILTER (WHERE source IN ('Solar', 'Eólica')) AS solar_and_wind
   GROUP BY year
|> SELECT year, round(hydro / 100) AS hydro_gwh, round(solar_and_wind / 100) AS new_renewables_gwh
|> EXTEND round(try_divide(new_renewables_gwh * 1000, hydro_gwh)) / 10 AS ratio_pct
|> ORDER BY year
