SELECT row_key, family, qualifier, value FROM serving
WHERE family = 'Tags_F' AND qualifier = 'Tags'
  AND row_key IN (SELECT CAST(owner_id AS VARCHAR) FROM posts WHERE owner_id IS NOT NULL)
