WITH asked AS (
  SELECT DISTINCT q.post_id, t.tag
  FROM (SELECT DISTINCT post_id, tags FROM questions) q,
       LATERAL (SELECT unnest(list_filter(string_split(q.tags, '>'), lambda p: length(p) >= 2 AND starts_with(p, '<')))[2:] AS tag) t
),
carried AS (
  SELECT tag, count(*) AS n FROM asked GROUP BY tag
)
SELECT a.tag, b.tag AS related_tag, CAST(count(*) AS BIGINT) AS questions, count(*) / any_value(c.n) AS share
FROM asked a JOIN asked b ON a.post_id = b.post_id AND a.tag <> b.tag JOIN carried c ON a.tag = c.tag
GROUP BY a.tag, b.tag
