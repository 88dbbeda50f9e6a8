SELECT row_key, family, qualifier, max(value) AS value
FROM cells WHERE load_id = 1 GROUP BY row_key, family, qualifier
