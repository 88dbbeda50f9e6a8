SELECT post_id, post_type, owner_id, tags FROM attributable
