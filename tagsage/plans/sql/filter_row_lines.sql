WITH stripped AS (
  SELECT 'users' AS dump, regexp_replace(value, '^[ \t\r\n\x0b\f]+', '') AS line FROM user_dump
  UNION ALL SELECT 'posts', regexp_replace(value, '^[ \t\r\n\x0b\f]+', '') FROM post_dump
  UNION ALL SELECT 'votes', regexp_replace(value, '^[ \t\r\n\x0b\f]+', '') FROM vote_dump
)
SELECT dump, line FROM stripped WHERE octet_length(encode(line)) > 9 AND starts_with(line, '<row Id=')
