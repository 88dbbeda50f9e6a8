SELECT vote_id, post_id, vote_type FROM scoring
