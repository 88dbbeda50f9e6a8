SELECT query_id, user_id FROM candidates
