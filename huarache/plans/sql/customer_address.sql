-- The postal address line of every shopper.
WITH s AS (SELECT DISTINCT shopper_id, address FROM shoppers)
SELECT s.shopper_id,
       CASE WHEN s.address IS NULL OR m.mun_code IS NULL THEN NULL
            ELSE concat_ws(', ',
                   concat_ws(' ', struct_extract(s.address, 'street'), struct_extract(s.address, 'ext_no'),
                             CASE WHEN struct_extract(s.address, 'int_no') IS NOT NULL AND struct_extract(s.address, 'int_no') <> ''
                                  THEN 'Int.' || struct_extract(s.address, 'int_no') END),
                   struct_extract(s.address, 'neighbourhood'),
                   'CP ' || struct_extract(s.address, 'postcode'),
                   m.mun_name, m.state_name)
       END AS address
FROM s LEFT JOIN municipalities m ON m.mun_code = struct_extract(s.address, 'mun_code')
