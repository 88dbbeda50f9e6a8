WITH pairs AS (
  SELECT family, row_key,
         CASE WHEN family = 'Score_F' THEN json_extract(value, '$.Users') ELSE json_extract(value, '$.Tags') END AS arr
  FROM serving WHERE family IN ('Score_F', 'Tags_F')
),
items AS (
  SELECT family, row_key, unnest(range(0, json_array_length(arr)::BIGINT)) AS i, arr FROM pairs
  WHERE arr IS NOT NULL AND json_type(arr) = 'ARRAY'
)
SELECT family, row_key, CAST(i + 1 AS INTEGER) AS position,
       CASE WHEN family = 'Score_F' THEN row_key ELSE json_extract_string(arr, '$[' || i || '][1]') END AS tag,
       CAST(CASE WHEN family = 'Score_F' THEN json_extract_string(arr, '$[' || i || '][1]') ELSE row_key END AS BIGINT) AS user_id,
       CAST(json_extract_string(arr, '$[' || i || '][0]') AS DOUBLE) AS percentile
FROM items
