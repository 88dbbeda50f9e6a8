WITH positions AS (
  SELECT tag AS query_id, CAST(1 AS INTEGER) AS pos, tag FROM tag_vocabulary
)
SELECT query_id AS tag, position, user_id, match_score, display_name FROM attached
