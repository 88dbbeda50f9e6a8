SELECT post_id, tag, user_id, score FROM exploded
