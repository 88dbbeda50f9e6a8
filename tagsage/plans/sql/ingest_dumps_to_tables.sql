WITH account AS (
  SELECT 'users' AS dump, (SELECT count(*) FROM user_dump) AS lines, (SELECT count(*) FROM u_rows) AS row_lines,
         (SELECT count(*) FROM u_good) AS parsed
  UNION ALL
  SELECT 'posts', (SELECT count(*) FROM post_dump), (SELECT count(*) FROM p_rows), (SELECT count(*) FROM p_good)
  UNION ALL
  SELECT 'votes', (SELECT count(*) FROM vote_dump), (SELECT count(*) FROM v_rows), (SELECT count(*) FROM v_good)
)
SELECT dump, CAST(lines AS BIGINT) AS lines, CAST(lines - row_lines AS BIGINT) AS skipped,
       CAST(row_lines - parsed AS BIGINT) AS quarantined, CAST(parsed AS BIGINT) AS parsed
FROM account
