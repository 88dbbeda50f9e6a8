SELECT post_id, up, down, accepted FROM tallies WHERE post_id NOT IN (SELECT post_id FROM posts WHERE post_id IS NOT NULL)
