SELECT tag, user_id, score, rank, user_count, percentile FROM ranks
