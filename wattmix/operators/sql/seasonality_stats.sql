-- Level and spread of the weather-driven sources per calendar month, over single facts.
-- The deviation sheds its floating-point noise first, so that an exact half rounds up.
FROM {generation}
|> WHERE source IN ('Hidráulica', 'Eólica', 'Solar')
|> AGGREGATE round(sum(rint(gwh * 100)) / (count(*) * 100)) AS avg_gwh,
             round(max(gwh)) AS max_gwh,
             round(min(gwh)) AS min_gwh,
             round(round(stddev_samp(gwh), 9)) AS stddev_gwh
   GROUP BY month, source
|> ORDER BY source, month NULLS LAST
