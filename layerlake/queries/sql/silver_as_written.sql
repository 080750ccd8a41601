SELECT * FROM legacy_rows
