SELECT query_id, pos, tag, user_id FROM leaders
