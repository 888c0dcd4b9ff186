-- Renewable energy against all the rest, nuclear included, for the years that have any.
FROM {annual_by_source}
|> EXTEND rint(total_gwh * 100) AS hundredths
|> AGGREGATE sum(hundredths) AS whole, sum(hundredths) FILTER (WHERE is_renewable) AS renewable
   GROUP BY year
|> WHERE renewable IS NOT NULL
|> EXTEND whole - renewable AS rest
|> SELECT year,
          round(whole / 100) AS total_gwh,
          round(renewable / 100) AS renewable_gwh,
          round(try_divide(renewable * 10000, whole)) / 100 AS renewable_pct,
          round(rest / 100) AS non_renewable_gwh,
          round(try_divide(rest * 10000, whole)) / 100 AS non_renewable_pct
|> ORDER BY year
