SELECT post_id, owner_id, tags FROM questions
