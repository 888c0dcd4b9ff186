-- The sources of the latest year, ranked on unrounded energy. Ties share a rank.
-- The window without a partition runs over the mart, which has one row per year and source.
FROM {annual_by_source}
|> EXTEND rint(total_gwh * 100) AS hundredths, rank() OVER (ORDER BY year DESC) AS recency
|> WHERE recency = 1
|> EXTEND sum(hundredths) OVER (PARTITION BY year) AS year_hundredths,
          rank() OVER (PARTITION BY year ORDER BY hundredths DESC) AS ranking
|> SELECT source, source_type,
          round(total_gwh) AS gwh,
          round(try_divide(hundredths * 10000, year_hundredths)) / 100 AS share_pct,
          ranking
|> ORDER BY ranking, source
