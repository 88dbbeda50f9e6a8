WITH v AS (
  SELECT tag FROM tag_vocabulary
)
SELECT tag FROM v WHERE contains(lower(tag), lower(''))
