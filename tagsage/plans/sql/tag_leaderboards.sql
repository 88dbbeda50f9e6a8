SELECT tag, max(user_count) AS user_count,
       list(struct_pack(percentile := percentile, user_id := user_id) ORDER BY rank) AS users
FROM ranks WHERE rank <= 100 GROUP BY tag
