WITH checked AS (
  SELECT e.*, EXISTS (SELECT 1 FROM serving p WHERE p.row_key = e.user_key AND p.family = 'Profile_F' AND p.qualifier = 'Profile') AS has_profile,
         EXISTS (SELECT 1 FROM serving p WHERE p.row_key = e.user_key AND p.family = 'Tags_F' AND p.qualifier = 'Tags') AS has_tags,
         o.tag IS NOT NULL AS has_tag, o.percentile AS own_percentile
  FROM entries e LEFT JOIN own_tags o ON o.row_key = e.user_key AND o.tag = e.tag
)
SELECT tag, position, CAST(user_key AS BIGINT) AS user_id, percentile, 'no_profile' AS fault FROM checked WHERE NOT has_profile
UNION ALL
SELECT tag, position, CAST(user_key AS BIGINT), percentile,
       CASE WHEN NOT has_tags THEN 'no_tags' WHEN NOT has_tag THEN 'tag_missing' ELSE 'other_percentile' END
FROM checked WHERE NOT has_tags OR NOT has_tag OR own_percentile IS DISTINCT FROM percentile
