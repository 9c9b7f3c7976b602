SELECT date, sentiment, CAST(num_posts AS BIGINT) AS num_posts FROM daily
