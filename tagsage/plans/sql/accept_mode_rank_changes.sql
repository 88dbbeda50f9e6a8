WITH b_scoring AS (
  SELECT vote_id, post_id, vote_type FROM votes WHERE vote_type IN ('1', '2', '3')
),
b_indicators AS (
  SELECT post_id, CAST(vote_type = '2' AS INTEGER) AS up, CAST(vote_type = '3' AS INTEGER) AS down,
         CAST(vote_type = '1' AS INTEGER) AS accepted
  FROM b_scoring
),
b_tallies AS (
  SELECT post_id, CAST(SUM(up) AS BIGINT) AS up, CAST(SUM(down) AS BIGINT) AS down,
         CAST(SUM(accepted) AS BIGINT) AS accepted
  FROM b_indicators GROUP BY post_id
),
b_voted AS (
  SELECT p.post_id, p.post_type, p.owner_id, p.tags, t.up, t.down, t.accepted
  FROM attributable p JOIN b_tallies t ON p.post_id = t.post_id
),
b_scores AS (
  SELECT tag, user_id, CAST(SUM(score) AS BIGINT) AS score FROM (
    SELECT unnest(list_transform(
             list_filter(string_split(tags, '>'), lambda p: length(p) >= 2 AND starts_with(p, '<')),
             lambda p: p[2:])) AS tag,
           owner_id AS user_id,
           CAST(CASE WHEN post_type = '1' THEN 5 * up - 2 * down
                     ELSE 10 * up - 2 * down + 15 * accepted END AS BIGINT) AS score
    FROM b_voted)
  GROUP BY tag, user_id
),
b_ranks AS (
  SELECT tag, user_id, CAST(row_number() OVER (PARTITION BY tag ORDER BY score DESC, user_id DESC) AS BIGINT) AS rank
  FROM b_scores
)
SELECT COALESCE(a.tag, b.tag) AS tag, COALESCE(a.user_id, b.user_id) AS user_id,
       a.rank AS rank_before, b.rank AS rank_after, a.rank - b.rank AS rank_change
FROM ranks a FULL OUTER JOIN b_ranks b ON a.tag = b.tag AND a.user_id = b.user_id
