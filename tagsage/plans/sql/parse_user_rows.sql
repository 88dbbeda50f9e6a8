SELECT a['Id'] AS id, a['DisplayName'] AS display_name, a['Views'] AS views, a['DownVotes'] AS down_votes, a['LastAccessDate'] AS last_access_date, a['Reputation'] AS reputation, a['UpVotes'] AS up_votes, a['CreationDate'] AS creation_date, a['AboutMe'] AS about_me, a['ProfileImageUrl'] AS profile_image_url, a['WebsiteUrl'] AS website_url, a['Location'] AS location, a['Age'] AS age, a['AccountId'] AS account_id FROM u_good
