-- Relative strength index (period 14) from the rounded ratio of all-history average gain
-- and loss: 100 r / (100 + r) for r whole hundredths, rounded half up to 2 places.
WITH c AS (
  SELECT id, name, date, close,
         ROW_NUMBER() OVER (PARTITION BY name ORDER BY date NULLS FIRST, id) AS pos,
         CAST(close * 1000000 AS HUGEINT)
           - LAG(CAST(close * 1000000 AS HUGEINT)) OVER (PARTITION BY name ORDER BY date NULLS FIRST, id) AS ch
  FROM stock_archive WHERE name IS NOT NULL),
g AS (
  SELECT id, name, date, close, pos,
         SUM(CASE WHEN ch >= 0 THEN ch END) OVER w AS us, COUNT(CASE WHEN ch >= 0 THEN ch END) OVER w AS uc,
         SUM(CASE WHEN ch < 0 THEN -ch END) OVER w AS ds, COUNT(CASE WHEN ch < 0 THEN ch END) OVER w AS dc
  FROM c
  WINDOW w AS (PARTITION BY name ORDER BY date NULLS FIRST, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
r AS (
  SELECT *, CASE WHEN pos > 14 AND uc > 0 AND dc > 0 THEN (200 * us * dc + ds * uc) // (2 * ds * uc) END AS rc
  FROM g)
SELECT id, name, date, CAST(close AS DOUBLE) AS price,
       CASE WHEN rc IS NOT NULL THEN ((20000 * rc + rc + 100) // (2 * rc + 200)) / 100.0 END AS rsi
FROM r
