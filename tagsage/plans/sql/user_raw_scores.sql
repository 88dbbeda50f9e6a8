SELECT user_id, list(struct_pack(score := score, tag := tag) ORDER BY score DESC, tag DESC) AS tags
FROM scores GROUP BY user_id
