SELECT * FROM e
