SELECT * FROM published_rows
