-- The enriched sales table over views pos_lines, social_posts and lexicon:
-- valid-date sale lines with revenue, each with its day's mean post score
-- and count of posts with text (0.0 and 0 on days without posts).
WITH
lex AS (
    SELECT lower(nfc_normalize(term)) AS term, kind,
           CASE kind WHEN 'word' THEN polarity WHEN 'intensifier' THEN intensity END AS weight
    FROM lexicon
    WHERE term IS NOT NULL AND (kind = 'negation' OR weight IS NOT NULL)
),
lexmap AS (
    SELECT map(list(term), list(kind)) AS kinds, map(list(term), list(weight)) AS weights FROM lex
),
lines AS (
    SELECT * REPLACE (
        CASE
            WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(trim(date), '%Y-%m-%d')::DATE
            WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 AND try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') IS NOT NULL
                THEN try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d')::DATE
            WHEN regexp_full_match(trim(date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(trim(date), '%m/%d/%Y')::DATE
        END AS date)
    FROM pos_lines
),
posts AS (
    SELECT CASE
            WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(trim(date), '%Y-%m-%d')::DATE
            WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 AND try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') IS NOT NULL
                THEN try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d')::DATE
            WHEN regexp_full_match(trim(date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(trim(date), '%m/%d/%Y')::DATE
        END AS date,
        post_text, platform, fetched_at, row_number() OVER () AS post,
        regexp_extract_all(lower(nfc_normalize(post_text)), '\p{L}+') AS toks
    FROM social_posts
),
hits AS (
    SELECT p.date, p.post_text, p.platform, p.post,
        list_filter(p.toks, lambda t: m.kinds[t] = 'word' AND m.weights[t] IS NOT NULL) AS ts,
        list_filter(list_transform(p.toks, lambda t, i:
            CASE WHEN m.kinds[t] = 'word' AND m.weights[t] IS NOT NULL THEN
                (CASE WHEN i > 1 AND m.kinds[p.toks[i - 1]] = 'intensifier'
                      THEN greatest(-1.0, least(1.0, m.weights[t] * m.weights[p.toks[i - 1]]))
                      ELSE m.weights[t] END)
                * (CASE WHEN (i > 1 AND m.kinds[p.toks[i - 1]] = 'negation')
                          OR (i > 2 AND m.kinds[p.toks[i - 1]] = 'intensifier' AND m.kinds[p.toks[i - 2]] = 'negation')
                        THEN -0.5 ELSE 1.0 END)
            END), lambda h: h IS NOT NULL) AS hs
    FROM posts p, lexmap m
    WHERE p.date IS NOT NULL
),
daily AS (
    SELECT date,
           avg(CASE WHEN post_text IS NULL OR len(hs) = 0 THEN 0.0 ELSE list_sum(hs) / len(hs) END) AS sentiment,
           count(post_text) AS num_posts
    FROM hits GROUP BY date
),
e AS (
    SELECT l.*,
           CAST(l.actual_selling_price * l.quantity_sold AS DECIMAL(38, 2)) AS sales,
           coalesce(d.sentiment, 0.0) AS sentiment,
           CAST(coalesce(d.num_posts, 0) AS BIGINT) AS num_posts
    FROM lines l LEFT JOIN daily d ON l.date = d.date
    WHERE l.date IS NOT NULL
)
