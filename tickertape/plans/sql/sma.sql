-- Simple moving average over the last 3 rows of each ticker's archived close, to 2 places.
WITH s AS (
  SELECT id, name, date, close,
         SUM(CAST(close * 1000000 AS HUGEINT)) OVER (PARTITION BY name ORDER BY date NULLS FIRST, id
             ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS su,
         COUNT(close) OVER (PARTITION BY name ORDER BY date NULLS FIRST, id
             ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n
  FROM stock_archive WHERE name IS NOT NULL)
SELECT id, name, date, CAST(close AS DOUBLE) AS price,
       CASE WHEN n > 0 THEN sign(su) * ((200 * abs(su) + n * 1000000) // (2 * n * 1000000)) / 100.0 END AS sma
FROM s
