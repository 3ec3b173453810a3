-- The archive without redelivered copies: the smallest id of each non-NULL source position,
-- and every row without a position.
SELECT * FROM stock_archive WHERE src_partition IS NULL OR src_offset IS NULL
UNION ALL
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY src_partition, src_offset ORDER BY id) AS rn
  FROM stock_archive WHERE src_partition IS NOT NULL AND src_offset IS NOT NULL)
WHERE rn = 1
