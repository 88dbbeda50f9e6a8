SELECT query_id, user_id, pos, percentile FROM candidate_scores
