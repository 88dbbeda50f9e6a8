WITH lines AS (
  SELECT 'users' AS dump FROM user_dump
  UNION ALL SELECT 'posts' FROM post_dump
  UNION ALL SELECT 'votes' FROM vote_dump
)
SELECT dump, CAST(count(*) AS BIGINT) AS line_count FROM lines GROUP BY dump
