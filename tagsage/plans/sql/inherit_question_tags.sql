SELECT post_id, parent_id, owner_id, tags FROM inherited
