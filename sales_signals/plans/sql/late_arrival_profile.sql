WITH delays AS (
    SELECT loaded_at::DATE - date AS delay, 1 AS line, 0 AS post FROM lines WHERE date IS NOT NULL
    UNION ALL
    SELECT fetched_at::DATE - date, 0, 1 FROM posts WHERE date IS NOT NULL
)
SELECT delay, sum(line), sum(post) FROM delays GROUP BY delay
