SELECT * FROM spellings
