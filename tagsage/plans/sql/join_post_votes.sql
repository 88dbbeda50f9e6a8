SELECT post_id, post_type, owner_id, tags, up, down, accepted FROM voted
