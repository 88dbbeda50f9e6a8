SELECT s.query_id,
       CASE WHEN s.tags IS NULL OR len(list_filter(s.tags, lambda t: t IS NOT NULL)) = 0 THEN 'empty'
            WHEN s.query_id NOT IN (SELECT query_id FROM candidates) THEN 'no_match'
            ELSE 'no_profile' END AS reason
FROM search_requests s WHERE s.query_id NOT IN (SELECT query_id FROM attached)
