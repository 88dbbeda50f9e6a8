SELECT user_id, display_name, views, down_votes, last_access_date, reputation, up_votes, creation_date, about_me, profile_image_url, website_url, location, age, account_id FROM profiles WHERE user_id IN (SELECT owner_id FROM posts WHERE owner_id IS NOT NULL)
