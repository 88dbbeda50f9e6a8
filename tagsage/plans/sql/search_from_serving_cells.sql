WITH candidates AS (
  SELECT DISTINCT p.query_id, e.user_key AS user_id
  FROM positions p JOIN entries e ON p.tag = e.tag
  JOIN serving s ON s.row_key = e.user_key AND s.family = 'Tags_F' AND s.qualifier = 'Tags'
),
totals AS (
  SELECT c.query_id, c.user_id, coalesce(SUM(o.percentile ORDER BY p.pos), 0.0) AS total
  FROM candidates c JOIN positions p ON c.query_id = p.query_id
  LEFT JOIN own_tags o ON o.row_key = c.user_id AND o.tag = p.tag
  GROUP BY c.query_id, c.user_id
)
SELECT t.query_id, t.position, t.user_id AS row_key, t.match_score, s.value AS profile
FROM top t JOIN serving s ON s.row_key = t.user_id AND s.family = 'Profile_F' AND s.qualifier = 'Profile'
