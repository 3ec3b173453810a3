-- Per ticker, the threshold submitted last (ties to the greater one) and the number of rules.
-- Rule values are strict JSON; a field counts only when its JSON type is the field's type.
WITH m AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", decode(value) AS v
  FROM rule_messages),
d AS (
  SELECT CASE WHEN json_type(v, '$.name') = 'VARCHAR' THEN json_extract_string(v, '$.name') END AS name,
         CASE WHEN json_type(v, '$.priceConfig') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(json_extract(v, '$.priceConfig') AS DOUBLE) END AS priceConfig,
         CASE WHEN json_type(v, '$.timestampConfig') = 'VARCHAR'
              THEN TRY_CAST(json_extract_string(v, '$.timestampConfig') AS TIMESTAMPTZ) END AS timestampConfig
  FROM m WHERE json_valid(v) AND json_type(v) = 'OBJECT')
SELECT name, arg_max(priceConfig, (timestampConfig, priceConfig)) AS priceConfig,
       max(timestampConfig) AS timestampConfig, count(*) AS rules
FROM d WHERE name IS NOT NULL AND priceConfig IS NOT NULL AND timestampConfig IS NOT NULL
GROUP BY name
