SELECT vote_id, post_id, vote_type, user_id, bounty_amount, creation_date FROM votes
