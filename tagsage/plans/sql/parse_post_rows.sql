SELECT post_id, post_type, parent_id, owner_id, tags, creation_date FROM posts
