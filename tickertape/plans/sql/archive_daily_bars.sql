-- Daily bars per ticker and date from intraday archive rows, copies of a source message once.
WITH rows AS (
  SELECT * FROM stock_archive
  WHERE name IS NOT NULL AND date IS NOT NULL AND (src_partition IS NULL OR src_offset IS NULL)
  UNION ALL
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY src_partition, src_offset ORDER BY id) AS rn
    FROM stock_archive
    WHERE name IS NOT NULL AND date IS NOT NULL AND src_partition IS NOT NULL AND src_offset IS NOT NULL)
  WHERE rn = 1)
SELECT name, date,
       arg_min(open, id) FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       arg_max(close, id) FILTER (WHERE close IS NOT NULL) AS close,
       arg_max(adjclose, id) FILTER (WHERE adjclose IS NOT NULL) AS adjclose,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS quotes
FROM rows GROUP BY name, date
