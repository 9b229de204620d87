-- Distinct rows per table that change when municipality 09010 becomes 09099.
SELECT 'municipalities' AS table_name, CAST(COUNT(*) FILTER (WHERE mun_code = '09010') AS BIGINT) AS rows_changed FROM municipalities
UNION ALL SELECT 'shoppers', CAST(COUNT(*) FILTER (WHERE struct_extract(address, 'mun_code') = '09010') AS BIGINT) FROM (SELECT DISTINCT * FROM shoppers)
UNION ALL SELECT 'branches', CAST(COUNT(*) FILTER (WHERE struct_extract(address, 'mun_code') = '09010') AS BIGINT) FROM branches
UNION ALL SELECT 'sellers', CAST(COUNT(*) FILTER (WHERE struct_extract(address, 'mun_code') = '09010') AS BIGINT) FROM sellers
UNION ALL SELECT 'providers', CAST(COUNT(*) FILTER (WHERE struct_extract(address, 'mun_code') = '09010') AS BIGINT) FROM providers
UNION ALL SELECT 'population_counts', CAST(COUNT(*) FILTER (WHERE mun_code = '09010') AS BIGINT) FROM (SELECT DISTINCT * FROM population_counts)
