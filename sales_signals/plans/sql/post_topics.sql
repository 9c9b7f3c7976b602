WITH p AS (
    SELECT post, list_filter(list_transform(toks, lambda t, i:
        CASE WHEN m.kinds[t] = 'word' AND m.weights[t] IS NOT NULL THEN
            (CASE WHEN i > 1 AND m.kinds[toks[i - 1]] = 'intensifier'
                  THEN greatest(-1.0, least(1.0, m.weights[t] * m.weights[toks[i - 1]])) ELSE m.weights[t] END)
            * (CASE WHEN (i > 1 AND m.kinds[toks[i - 1]] = 'negation')
                      OR (i > 2 AND m.kinds[toks[i - 1]] = 'intensifier' AND m.kinds[toks[i - 2]] = 'negation')
                    THEN -0.5 ELSE 1.0 END)
        END), lambda h: h IS NOT NULL) AS hs, toks
    FROM posts, lexmap m WHERE post_text IS NOT NULL
),
s AS (SELECT post, toks, coalesce(list_sum(hs) / nullif(len(hs), 0), 0.0) AS score FROM p),
said AS (SELECT DISTINCT post, unnest(toks) AS word FROM s),
words AS (SELECT DISTINCT word FROM said WHERE word NOT IN (SELECT term FROM lexicon WHERE term IS NOT NULL)),
sides AS (
    SELECT w.word, s.score, d.post IS NOT NULL AS uses
    FROM words w CROSS JOIN s LEFT JOIN said d ON d.word = w.word AND d.post = s.post
),
f AS (
    SELECT word, count(*) FILTER (uses) AS n, count(*) FILTER (NOT uses) AS m,
        avg(score) FILTER (uses) AS a, avg(score) FILTER (NOT uses) AS b,
        var_samp(score) FILTER (uses) AS v1, var_samp(score) FILTER (NOT uses) AS v2,
        max(score) FILTER (uses) = min(score) FILTER (uses) AND max(score) FILTER (NOT uses) = min(score) FILTER (NOT uses) AS constant
    FROM sides GROUP BY word
)
SELECT word, n, a, b, CASE WHEN n > 1 AND m > 1 AND NOT constant THEN (a - b) / sqrt(v1 / n + v2 / m) END FROM f
