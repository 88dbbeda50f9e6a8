SELECT query_id, position, user_id, match_score, display_name, views, down_votes, last_access_date, reputation, up_votes, creation_date, about_me, profile_image_url, website_url, location, age, account_id FROM attached
