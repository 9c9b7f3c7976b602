SELECT * FROM e WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-05-31'
