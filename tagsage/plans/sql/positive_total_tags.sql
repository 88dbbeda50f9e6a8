WITH totals AS (
  SELECT tag, CAST(SUM(score) AS BIGINT) AS total FROM scores GROUP BY tag
)
SELECT s.tag, s.user_id, s.score, t.total FROM scores s JOIN totals t ON s.tag = t.tag WHERE t.total > 0
