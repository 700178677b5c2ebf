SELECT * FROM normalized
