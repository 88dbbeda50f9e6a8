WITH requested AS (
  SELECT query_id, min(pos) AS pos, tag FROM positions WHERE tag IS NOT NULL GROUP BY query_id, tag
),
matches AS (
  SELECT a.query_id, a.position, a.user_id, e.post_id, list(DISTINCT struct_pack(pos := r.pos, tag := r.tag)) AS found
  FROM attached a JOIN requested r ON a.query_id = r.query_id
  JOIN exploded e ON e.user_id = a.user_id AND e.tag = r.tag
  GROUP BY a.query_id, a.position, a.user_id, e.post_id
),
facts AS (
  SELECT DISTINCT s.post_id, s.post_type, s.score, CASE WHEN s.post_type = '1' THEN s.post_id ELSE p.parent_id END AS question
  FROM scored s JOIN posts p ON p.post_id = s.post_id
),
titles AS (
  SELECT DISTINCT CAST(a['Id'] AS BIGINT) AS post_id, a['Title'] AS title FROM p_good
),
placed AS (
  SELECT m.*, f.post_type, f.score, f.question,
         row_number() OVER (PARTITION BY m.query_id, m.position ORDER BY f.score DESC, m.post_id DESC) AS place
  FROM matches m JOIN facts f ON f.post_id = m.post_id
)
SELECT query_id, position, user_id, CAST(place AS INTEGER) AS place, p.post_id, post_type, score,
       list_transform(list_sort(found), lambda x: x.tag) AS matched_tags, title
FROM placed p LEFT JOIN titles t ON t.post_id = p.question
WHERE place <= 3
