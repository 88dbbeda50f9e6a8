WITH positions AS (
  SELECT query_id, CAST(pos AS INTEGER) AS pos, tag
  FROM (SELECT query_id, unnest(tags) AS tag, unnest(generate_series(1, len(tags))) AS pos
        FROM (SELECT 0::BIGINT AS query_id, tags FROM (SELECT tags FROM search_requests ORDER BY query_id LIMIT 1)) WHERE tags IS NOT NULL AND len(tags) > 0)
)
SELECT query_id, position, user_id, match_score, display_name, views, down_votes, last_access_date, reputation, up_votes, creation_date, about_me, profile_image_url, website_url, location, age, account_id FROM attached
