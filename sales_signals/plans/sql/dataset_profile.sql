SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(15 AS INTEGER) AS column_count, min(date) AS min_date, max(date) AS max_date FROM e
