SELECT post_id, parent_id, owner_id, tags FROM inherited ORDER BY post_id LIMIT 100
