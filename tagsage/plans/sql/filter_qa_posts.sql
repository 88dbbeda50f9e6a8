SELECT post_id, post_type, parent_id, owner_id, tags FROM posts WHERE post_type IN ('1', '2')
