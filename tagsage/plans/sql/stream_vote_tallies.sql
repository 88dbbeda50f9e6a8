SELECT post_id, up, down, accepted FROM tallies
