-- 1-based position of each archived quote within its ticker's ordered series.
SELECT id, name, ROW_NUMBER() OVER (PARTITION BY name ORDER BY date NULLS FIRST, id) AS pos
FROM stock_archive WHERE name IS NOT NULL
