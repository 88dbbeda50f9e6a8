SELECT tag, CAST(count(*) AS DOUBLE) AS approx_rows FROM exploded GROUP BY tag
