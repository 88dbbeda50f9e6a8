SELECT v.tag, CAST(count(r.tag) AS BIGINT) AS user_count,
       CAST(count(r.tag) FILTER (WHERE r.rank <= 100) AS BIGINT) AS leaders
FROM tag_vocabulary v LEFT JOIN ranks r ON v.tag = r.tag GROUP BY v.tag
