SELECT date, platform, avg(CASE WHEN post_text IS NULL OR len(hs) = 0 THEN 0.0 ELSE list_sum(hs) / len(hs) END), count(post_text)
FROM hits WHERE platform IS NOT NULL GROUP BY date, platform
