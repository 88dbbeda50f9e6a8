WITH lines AS (
  SELECT value FROM post_dump
)
SELECT value FROM lines
