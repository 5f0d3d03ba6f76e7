SELECT * FROM credited
