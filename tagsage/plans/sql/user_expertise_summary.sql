SELECT r.user_id, p.display_name, CAST(count(*) AS BIGINT) AS tag_count,
       arg_max(r.tag, struct_pack(pc := r.percentile, t := r.tag)) AS best_tag,
       max(r.percentile) AS best_percentile, CAST(SUM(r.score) AS BIGINT) AS total_score
FROM ranks r JOIN profiles p ON r.user_id = p.user_id GROUP BY r.user_id, p.display_name
