WITH indicators AS (
  SELECT post_id, CAST(vote_type = '2' AS INTEGER) AS up, CAST(vote_type = '3' AS INTEGER) AS down,
         CAST(vote_type = '1' AS INTEGER) AS accepted
  FROM scoring
)
SELECT tag, user_id, score, rank, user_count, percentile FROM ranks
