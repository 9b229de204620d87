-- Values of unique columns that clash when case and accents are ignored.
WITH f AS (
  SELECT 'shoppers' AS table_name, 'email' AS column_name, lower(strip_accents(email)) AS folded_value,
         CAST(shopper_id AS VARCHAR) AS id
    FROM (SELECT DISTINCT * FROM shoppers) WHERE email IS NOT NULL
  UNION ALL SELECT 'sellers', 'email', lower(strip_accents(email)), CAST(seller_id AS VARCHAR) FROM sellers WHERE email IS NOT NULL
  UNION ALL SELECT 'providers', 'email', lower(strip_accents(email)), CAST(provider_id AS VARCHAR) FROM providers WHERE email IS NOT NULL
  UNION ALL SELECT 'models', 'name', lower(strip_accents(name)), CAST(model_id AS VARCHAR) FROM models WHERE name IS NOT NULL
  UNION ALL SELECT 'municipalities', 'state_code,mun_name',
                   lower(strip_accents(state_code)) || '|' || lower(strip_accents(mun_name)), mun_code
    FROM municipalities WHERE state_code IS NOT NULL AND mun_name IS NOT NULL)
SELECT table_name, column_name, folded_value, CAST(COUNT(DISTINCT id) AS BIGINT) AS ids
FROM f GROUP BY ALL HAVING COUNT(DISTINCT id) >= 2
ORDER BY table_name, column_name, folded_value
