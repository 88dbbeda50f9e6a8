WITH parts AS (
  SELECT string_split(value, ':') AS p FROM user_spec
)
SELECT p[1] AS name, p[2] AS type_code, COALESCE(array_to_string(p[3:], ':'), '') AS default_value FROM parts
