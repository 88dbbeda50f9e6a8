SELECT tag, user_id, score FROM scores
