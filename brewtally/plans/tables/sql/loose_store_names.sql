-- Every trimmed spelling that leads to a code: a listed name, or one that toggling 店 turns into it.
SELECT spelling, arg_min(store_code, preference) AS likely_code
FROM (
    SELECT store AS spelling, store_code, 1 AS preference FROM stores
    UNION ALL SELECT store || '店', store_code, 2 FROM stores
    UNION ALL SELECT store[:-2], store_code, 2 FROM stores
        WHERE store LIKE '%店' AND store NOT LIKE '%店店'
) GROUP BY spelling
