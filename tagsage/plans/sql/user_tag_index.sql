SELECT user_id, list(struct_pack(percentile := percentile, tag := tag) ORDER BY percentile DESC, tag DESC) AS tags
FROM ranks GROUP BY user_id
