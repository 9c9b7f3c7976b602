WITH sp AS (
    SELECT s.post_id, s.fetched_at, s.post_text,
           regexp_extract_all(lower(nfc_normalize(s.post_text)), '\p{L}+') AS toks
    FROM social_posts s
),
sh AS (
    SELECT sp.post_id, sp.fetched_at, sp.post_text,
        list_filter(list_transform(sp.toks, lambda t, i:
            CASE WHEN m.kinds[t] = 'word' AND m.weights[t] IS NOT NULL THEN
                (CASE WHEN i > 1 AND m.kinds[sp.toks[i - 1]] = 'intensifier'
                      THEN greatest(-1.0, least(1.0, m.weights[t] * m.weights[sp.toks[i - 1]]))
                      ELSE m.weights[t] END)
                * (CASE WHEN (i > 1 AND m.kinds[sp.toks[i - 1]] = 'negation')
                          OR (i > 2 AND m.kinds[sp.toks[i - 1]] = 'intensifier' AND m.kinds[sp.toks[i - 2]] = 'negation')
                        THEN -0.5 ELSE 1.0 END)
            END), lambda h: h IS NOT NULL) AS hs
    FROM sp, lexmap m
)
SELECT post_id, fetched_at,
       CASE WHEN post_text IS NULL OR len(hs) = 0 THEN 0.0 ELSE list_sum(hs) / len(hs) END AS score
FROM sh
