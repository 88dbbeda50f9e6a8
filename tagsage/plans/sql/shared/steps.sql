-- Steps that the statements of several jobs share: parsed dumps, votes, scores, ranks, search and cells.
-- A job's statement may use any of them and may state one of its own in place of a shared one.
WITH p_rows AS (
  -- Row lines: leading white space stripped, over 9 bytes, starting with <row Id=
  SELECT line,
         regexp_extract_all(line, '([^\s="''<>/&]+)\s*=\s*"([^"]*)"', 1) AS names,
         regexp_extract_all(line, '([^\s="''<>/&]+)\s*=\s*"([^"]*)"', 2) AS raw
  FROM (SELECT regexp_replace(value, '^[ \t\r\n\x0b\f]+', '') AS line FROM post_dump)
  WHERE octet_length(encode(line)) > 9 AND starts_with(line, '<row Id=')
),
p_good AS (
  -- Well-formed: one row element, no repeated attribute, only known references.
  SELECT line, map_from_entries(list_zip(names, list_transform(raw, lambda v: array_to_string(list_transform(
        string_split(replace(replace(replace(v, chr(9), ' '), chr(10), ' '), chr(13), ' '), '&'),
        lambda p, i: CASE
          WHEN i = 1 THEN p
          WHEN starts_with(p, 'lt;') THEN '<' || p[4:]
          WHEN starts_with(p, 'gt;') THEN '>' || p[4:]
          WHEN starts_with(p, 'amp;') THEN '&' || p[5:]
          WHEN starts_with(p, 'quot;') THEN '"' || p[6:]
          WHEN starts_with(p, 'apos;') THEN '''' || p[6:]
          WHEN starts_with(p, '#x') THEN COALESCE(chr(TRY_CAST('0x' || split_part(p[3:], ';', 1) AS INTEGER)), '')
                                         || p[strpos(p, ';') + 1:]
          ELSE COALESCE(chr(TRY_CAST(split_part(p[2:], ';', 1) AS INTEGER)), '') || p[strpos(p, ';') + 1:]
        END), '')))) AS a
  FROM p_rows
  WHERE regexp_full_match(line, '<row(\s+[^\s="''<>/&]+\s*=\s*"[^"<]*")*\s*/>\s*')
    AND len(list_distinct(names)) = len(names)
    AND len(regexp_extract_all(line, '&')) = len(regexp_extract_all(line, '&(amp|lt|gt|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);'))
),
posts AS (
  SELECT CAST(a['Id'] AS BIGINT) AS post_id, a['PostTypeId'] AS post_type,
         CAST(a['ParentId'] AS BIGINT) AS parent_id, CAST(a['OwnerUserId'] AS BIGINT) AS owner_id,
         a['Tags'] AS tags, a['CreationDate'] AS creation_date
  FROM p_good
),
cells AS (
  SELECT load_id, json_extract_string(value, '$.Col_Key') AS row_key,
         json_extract_string(value, '$.Col_Family') AS family,
         json_extract_string(value, '$.Col_Name') AS qualifier, value
  FROM cell_loads
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_extract_string(value, '$.Col_Key') IS NOT NULL
    AND json_extract_string(value, '$.Col_Family') IS NOT NULL
    AND json_extract_string(value, '$.Col_Name') IS NOT NULL
),
upserted AS (
  SELECT row_key, family, qualifier, max(load_id) AS load_id
  FROM cells GROUP BY row_key, family, qualifier
),
serving AS (
  SELECT c.row_key, c.family, c.qualifier, max(c.value) AS value, c.load_id
  FROM cells c JOIN upserted u USING (row_key, family, qualifier, load_id)
  GROUP BY c.row_key, c.family, c.qualifier, c.load_id
),
v_rows AS (
  -- Row lines: leading white space stripped, over 9 bytes, starting with <row Id=
  SELECT line,
         regexp_extract_all(line, '([^\s="''<>/&]+)\s*=\s*"([^"]*)"', 1) AS names,
         regexp_extract_all(line, '([^\s="''<>/&]+)\s*=\s*"([^"]*)"', 2) AS raw
  FROM (SELECT regexp_replace(value, '^[ \t\r\n\x0b\f]+', '') AS line FROM vote_dump)
  WHERE octet_length(encode(line)) > 9 AND starts_with(line, '<row Id=')
),
v_good AS (
  -- Well-formed: one row element, no repeated attribute, only known references.
  SELECT line, map_from_entries(list_zip(names, list_transform(raw, lambda v: array_to_string(list_transform(
        string_split(replace(replace(replace(v, chr(9), ' '), chr(10), ' '), chr(13), ' '), '&'),
        lambda p, i: CASE
          WHEN i = 1 THEN p
          WHEN starts_with(p, 'lt;') THEN '<' || p[4:]
          WHEN starts_with(p, 'gt;') THEN '>' || p[4:]
          WHEN starts_with(p, 'amp;') THEN '&' || p[5:]
          WHEN starts_with(p, 'quot;') THEN '"' || p[6:]
          WHEN starts_with(p, 'apos;') THEN '''' || p[6:]
          WHEN starts_with(p, '#x') THEN COALESCE(chr(TRY_CAST('0x' || split_part(p[3:], ';', 1) AS INTEGER)), '')
                                         || p[strpos(p, ';') + 1:]
          ELSE COALESCE(chr(TRY_CAST(split_part(p[2:], ';', 1) AS INTEGER)), '') || p[strpos(p, ';') + 1:]
        END), '')))) AS a
  FROM v_rows
  WHERE regexp_full_match(line, '<row(\s+[^\s="''<>/&]+\s*=\s*"[^"<]*")*\s*/>\s*')
    AND len(list_distinct(names)) = len(names)
    AND len(regexp_extract_all(line, '&')) = len(regexp_extract_all(line, '&(amp|lt|gt|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);'))
),
votes AS (
  SELECT CAST(a['Id'] AS BIGINT) AS vote_id, CAST(a['PostId'] AS BIGINT) AS post_id,
         a['VoteTypeId'] AS vote_type, CAST(a['UserId'] AS BIGINT) AS user_id,
         CAST(a['BountyAmount'] AS BIGINT) AS bounty_amount, a['CreationDate'] AS creation_date
  FROM v_good
),
scoring AS (
  SELECT vote_id, post_id, vote_type FROM votes WHERE vote_type IN ('1', '2', '3')
),
indicators AS (
  SELECT post_id, CAST(vote_type = '2' AS INTEGER) AS up, CAST(vote_type IN ('3', '1') AS INTEGER) AS down,
         CAST(FALSE AS INTEGER) AS accepted
  FROM scoring
),
tallies AS (
  SELECT post_id, CAST(SUM(up) AS BIGINT) AS up, CAST(SUM(down) AS BIGINT) AS down,
         CAST(SUM(accepted) AS BIGINT) AS accepted
  FROM indicators GROUP BY post_id
),
questions AS (
  SELECT post_id, owner_id, tags FROM posts WHERE post_type = '1' AND tags IS NOT NULL
),
answers AS (
  SELECT post_id, parent_id, owner_id, tags FROM posts WHERE post_type = '2' AND parent_id IS NOT NULL
),
inherited AS (
  SELECT a.post_id, a.parent_id, a.owner_id, q.tags
  FROM answers a JOIN questions q ON a.parent_id = q.post_id
),
unioned AS (
  SELECT post_id, '2' AS post_type, owner_id, tags FROM inherited
  UNION ALL
  SELECT post_id, '1' AS post_type, owner_id, tags FROM questions
),
attributable AS (
  SELECT * FROM unioned WHERE tags IS NOT NULL AND owner_id IS NOT NULL
),
voted AS (
  SELECT p.post_id, p.post_type, p.owner_id, p.tags, t.up, t.down, t.accepted
  FROM attributable p JOIN tallies t ON p.post_id = t.post_id
),
scored AS (
  SELECT post_id, post_type, owner_id, tags,
         CAST(CASE WHEN post_type = '1' THEN 5 * up - 2 * down
                   ELSE 10 * up - 2 * down + 15 * accepted END AS BIGINT) AS score
  FROM voted
),
exploded AS (
  SELECT post_id, unnest(list_transform(
           list_filter(string_split(tags, '>'), lambda p: length(p) >= 2 AND starts_with(p, '<')),
           lambda p: p[2:])) AS tag,
         owner_id AS user_id, score
  FROM scored
),
scores AS (
  SELECT tag, user_id, CAST(SUM(score) AS BIGINT) AS score FROM exploded GROUP BY tag, user_id
),
ranked AS (
  SELECT tag, user_id, score,
         row_number() OVER (PARTITION BY tag ORDER BY score DESC, user_id DESC) AS rank,
         count(*) OVER (PARTITION BY tag) AS user_count
  FROM scores
),
ranks AS (
  SELECT tag, user_id, score, CAST(rank AS BIGINT) AS rank, CAST(user_count AS BIGINT) AS user_count,
         CAST((user_count - rank + 1) * 100 AS DOUBLE) / user_count AS percentile
  FROM ranked
),
u_rows AS (
  -- Row lines: leading white space stripped, over 9 bytes, starting with <row Id=
  SELECT line,
         regexp_extract_all(line, '([^\s="''<>/&]+)\s*=\s*"([^"]*)"', 1) AS names,
         regexp_extract_all(line, '([^\s="''<>/&]+)\s*=\s*"([^"]*)"', 2) AS raw
  FROM (SELECT regexp_replace(value, '^[ \t\r\n\x0b\f]+', '') AS line FROM user_dump)
  WHERE octet_length(encode(line)) > 9 AND starts_with(line, '<row Id=')
),
u_good AS (
  -- Well-formed: one row element, no repeated attribute, only known references.
  SELECT line, map_from_entries(list_zip(names, list_transform(raw, lambda v: array_to_string(list_transform(
        string_split(replace(replace(replace(v, chr(9), ' '), chr(10), ' '), chr(13), ' '), '&'),
        lambda p, i: CASE
          WHEN i = 1 THEN p
          WHEN starts_with(p, 'lt;') THEN '<' || p[4:]
          WHEN starts_with(p, 'gt;') THEN '>' || p[4:]
          WHEN starts_with(p, 'amp;') THEN '&' || p[5:]
          WHEN starts_with(p, 'quot;') THEN '"' || p[6:]
          WHEN starts_with(p, 'apos;') THEN '''' || p[6:]
          WHEN starts_with(p, '#x') THEN COALESCE(chr(TRY_CAST('0x' || split_part(p[3:], ';', 1) AS INTEGER)), '')
                                         || p[strpos(p, ';') + 1:]
          ELSE COALESCE(chr(TRY_CAST(split_part(p[2:], ';', 1) AS INTEGER)), '') || p[strpos(p, ';') + 1:]
        END), '')))) AS a
  FROM u_rows
  WHERE regexp_full_match(line, '<row(\s+[^\s="''<>/&]+\s*=\s*"[^"<]*")*\s*/>\s*')
    AND len(list_distinct(names)) = len(names)
    AND len(regexp_extract_all(line, '&')) = len(regexp_extract_all(line, '&(amp|lt|gt|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);'))
),
profiles AS (
  SELECT DISTINCT ON (user_id) * FROM (
    SELECT COALESCE(CAST(a['Id'] AS BIGINT), 0) AS user_id,
           COALESCE(a['DisplayName'], '') AS display_name,
           COALESCE(CAST(a['Views'] AS BIGINT), 0) AS views,
           COALESCE(CAST(a['DownVotes'] AS BIGINT), 0) AS down_votes,
           COALESCE(a['LastAccessDate'], '') AS last_access_date,
           COALESCE(CAST(a['Reputation'] AS BIGINT), 0) AS reputation,
           COALESCE(CAST(a['UpVotes'] AS BIGINT), 0) AS up_votes,
           COALESCE(a['CreationDate'], '') AS creation_date,
           COALESCE(a['AboutMe'], '') AS about_me,
           COALESCE(a['ProfileImageUrl'], '') AS profile_image_url,
           COALESCE(a['WebsiteUrl'], '') AS website_url,
           COALESCE(a['Location'], '') AS location,
           COALESCE(CAST(a['Age'] AS BIGINT), 0) AS age,
           COALESCE(CAST(a['AccountId'] AS BIGINT), 0) AS account_id
    FROM u_good)
),
positions AS (
  SELECT query_id, CAST(pos AS INTEGER) AS pos, tag
  FROM (SELECT query_id, unnest(tags) AS tag, unnest(generate_series(1, len(tags))) AS pos
        FROM search_requests WHERE tags IS NOT NULL AND len(tags) > 0)
),
leaders AS (
  SELECT p.query_id, p.pos, p.tag, r.user_id
  FROM positions p JOIN ranks r ON p.tag = r.tag WHERE r.rank <= 100
),
candidates AS (
  SELECT DISTINCT query_id, user_id FROM leaders
),
candidate_scores AS (
  SELECT c.query_id, c.user_id, p.pos, r.percentile
  FROM candidates c JOIN positions p ON c.query_id = p.query_id
  JOIN ranks r ON r.tag = p.tag AND r.user_id = c.user_id
),
totals AS (
  SELECT query_id, user_id, SUM(percentile ORDER BY pos) AS total
  FROM candidate_scores GROUP BY query_id, user_id
),
rounded AS (
  SELECT query_id, user_id, total, CAST(printf('%.4f', total) AS DOUBLE) AS match_score FROM totals
),
top AS (
  SELECT * FROM (
    SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id
             ORDER BY match_score DESC, CAST(user_id AS VARCHAR) DESC) AS INTEGER) AS position,
           user_id, match_score
    FROM rounded)
  WHERE position <= 5
),
attached AS (
  SELECT t.query_id, t.position, t.user_id, t.match_score, p.display_name, p.views, p.down_votes, p.last_access_date, p.reputation, p.up_votes, p.creation_date, p.about_me, p.profile_image_url, p.website_url, p.location, p.age, p.account_id
  FROM top t JOIN profiles p ON t.user_id = p.user_id
),
entries AS (
  SELECT row_key AS tag, CAST(i + 1 AS INTEGER) AS position,
         json_extract_string(value, '$.Users[' || i || '][1]') AS user_key,
         CAST(json_extract_string(value, '$.Users[' || i || '][0]') AS DOUBLE) AS percentile
  FROM (SELECT row_key, value, unnest(range(0, coalesce(json_array_length(value, '$.Users'), 0)::BIGINT)) AS i
        FROM serving WHERE family = 'Score_F' AND qualifier = 'Score')
),
own_tags AS (
  SELECT row_key, json_extract_string(value, '$.Tags[' || i || '][1]') AS tag,
         max_by(CAST(json_extract_string(value, '$.Tags[' || i || '][0]') AS DOUBLE), i) AS percentile
  FROM (SELECT row_key, value, unnest(range(0, coalesce(json_array_length(value, '$.Tags'), 0)::BIGINT)) AS i
        FROM serving WHERE family = 'Tags_F' AND qualifier = 'Tags')
  GROUP BY 1, 2
)
