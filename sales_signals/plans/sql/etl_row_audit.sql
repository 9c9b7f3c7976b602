SELECT 'pos_lines_read' AS stage, CAST(count(*) AS BIGINT) AS rows FROM pos_lines
UNION ALL SELECT 'social_posts_read', CAST(count(*) AS BIGINT) FROM social_posts
UNION ALL SELECT 'pos_lines_valid', CAST(count(*) AS BIGINT) FROM lines WHERE date IS NOT NULL
UNION ALL SELECT 'social_posts_valid', CAST(count(*) AS BIGINT) FROM posts WHERE date IS NOT NULL
UNION ALL SELECT 'enriched_written', CAST(count(*) AS BIGINT) FROM e
